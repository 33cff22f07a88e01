import random
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelcast.llm.tokenizing import default_tokenizer_path
from panelcast.runtime import materialize, create_small_dataframe
from tests.checks import to_records
from tests.llm.made_up import corpus, make_document, generate_prose, to_multiset

BENCHMARK_ITEM = generate_prose(random.Random(9), 14)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_small_dataframe(
        spark, [{"item_id": 0, "text": BENCHMARK_ITEM}], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def unpack_documents(chunks):
    """Reassemble each document's token chunks and return the decoded text by `doc_id`."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokens_by_doc = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        tokens_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    rng = random.Random(1)
    clean_docs = [
        make_document(n, generate_prose(rng, 400, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    prefix = generate_prose(rng, 200)
    suffix = generate_prose(rng, 200)
    dirty_docs = [
        make_document(20, "404 -- 17.5 %"),
        make_document(21, clean_docs[0]["text"].upper()),
        make_document(22, f"{prefix}<{clean_docs[2]['text'][:500]}>{suffix}"),
        make_document(
            23,
            f"{generate_prose(rng, 100)} {BENCHMARK_ITEM} {generate_prose(rng, 100)}",
        ),
    ]
    corpus(spark, clean_docs + dirty_docs).write.parquet(f"{folder}/documents.parquet")
    expected = {doc["doc_id"]: doc["text"] for doc in clean_docs} | {
        22: f"{prefix}<>{suffix}"
    }
    assert unpack_documents(to_records(corpus_pipeline.run(spark, folder))) == expected


def test_main_resumes_after_interruption_and_writes_sequences(
    spark, data_dir, sample_rows, tmp_path, monkeypatch
):
    started_stages = []
    stages_to_fail = {"suffix_dedup"}

    def run_stage(name, stage, *args):
        started_stages.append(name)
        if name in stages_to_fail:
            raise InterruptedError(stages_to_fail.pop())
        return stage(*args)

    stages = [
        (name, partial(run_stage, name, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.main([data_dir, str(tmp_path)])
    corpus_pipeline.main([data_dir, str(tmp_path)])
    stage_names = [name for name, _ in stages]
    assert started_stages == stage_names[:3] + stage_names[2:]

    filtered_docs, chunks, sequences, sizes = (
        pq.read_table(tmp_path / name).to_pylist()
        for name in (
            "4-benchmark_decontamination",
            "5-sequence_packing",
            "sequences",
            "sizes",
        )
    )
    assert unpack_documents(chunks) == {
        doc["doc_id"]: doc["text"] for doc in filtered_docs
    }
    assert sum(row["n_tokens"] for row in sequences) == sum(
        chunk["length"] for chunk in chunks
    )
    sizes_by_stage = {row["stage"]: (row["n_docs"], row["n_bytes"]) for row in sizes}
    assert sizes_by_stage.keys() == {"input", *stage_names[:4]}
    for stage, docs in (("input", sample_rows), (stage_names[3], filtered_docs)):
        assert sizes_by_stage[stage] == (
            len(docs),
            sum(len(doc["text"].encode()) for doc in docs),
        )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 14),
        ("simhash_dedup", 13),
        ("suffix_dedup", 17),
        ("benchmark_decontamination", 18),
    ],
)
def test_filter_stage_preserves_columns_of_edge_case_rows(
    spark, folder, odd_docs, name, n_rows
):
    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, odd_docs, folder))
    assert result.dtypes == odd_docs.dtypes and result.count() == n_rows
    result, input_rows = (
        to_multiset(to_records(docs.drop("text", "n_chars")))
        for docs in (result, odd_docs)
    )
    assert result <= input_rows


def test_sequence_packing_includes_all_edge_case_rows(
    spark, folder, odd_docs, odd_rows
):
    chunks_df = corpus_pipeline.sequence_packing(spark, odd_docs, folder)
    assert to_multiset(
        to_records(chunks_df.filter("start = 0")), "doc_id"
    ) == to_multiset(odd_rows, "doc_id")


def test_all_stages_handle_empty_input(spark, folder, no_docs):
    docs = no_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    assert docs.count() == 0 and "sequence_id" in docs.columns
