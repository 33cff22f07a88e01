SELECT obs_id, stn, obs_date,
       (('0x' || md5('42|' || stn || '|' || obs_date)[1:8])::BIGINT % 10000)::INTEGER AS bucket,
       CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS split
FROM {forecast_table}
