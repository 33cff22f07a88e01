-- Every delivered line with its fields, and whether it is a data line.
SELECT *,
       NOT starts_with(line_text, '#') AND trim(line_text, ' ') <> '' AS is_data,
       f[1] AS stn, f[2] AS obs_date, f[3] AS ddvec, f[4] AS fhvec, f[5] AS fg, f[6] AS fhx,
       f[7] AS fhxh, f[8] AS fhn, f[9] AS fhnh, f[10] AS fxx, f[11] AS fxxh, f[12] AS tg,
       f[13] AS tn, f[14] AS tnh, f[15] AS tx, f[16] AS txh, f[17] AS t10n, f[18] AS t10nh,
       f[19] AS sq, f[20] AS sp, f[21] AS q, f[22] AS dr, f[23] AS rh, f[24] AS rhx,
       f[25] AS rhxh, f[26] AS pg, f[27] AS px, f[28] AS pxh, f[29] AS pn, f[30] AS pnh,
       f[31] AS vvn, f[32] AS vvnh, f[33] AS vvx, f[34] AS vvxh, f[35] AS ng, f[36] AS ug,
       f[37] AS ux, f[38] AS uxh, f[39] AS un, f[40] AS unh, f[41] AS ev24
FROM (SELECT *, string_split(line_text, ',') AS f FROM export_lines)
