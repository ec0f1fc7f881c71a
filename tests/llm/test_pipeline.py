"""The documents and benchmark are synthetic, including the email address and credential."""

import random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from ratelake.llm.queries import TABLES
from ratelake.workspace import materialize
from tests.llm.support import (
    make_corpus,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted_rows


def write_table(data_dir, name: str, rows: list[tuple]) -> None:
    pq.write_table(make_arrow_table(TABLES[name], rows), data_dir / f"{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, word_tokenizer):
    rng = random.Random(13)
    original = generate_text(rng, 20_000)
    passage = generate_text(rng, 30)
    message_body = generate_text(rng, 200)
    texts = [
        *(generate_text(rng, 100) for _ in range(10)),
        f"{message_body} someone@mail.test token = 'madeup0000000001'",
        original,
        f"{generate_text(rng, 100)} {passage}",
        f"{original} again",
        original,
        generate_text(rng, 100).replace(" ", "$$$ "),
        "too short",
        None,
    ]
    write_table(tmp_path, "benchmark", [(1, passage)])
    docs = with_conflicting_columns(make_corpus(spark, texts))
    docs = docs.union(docs.filter("doc_id = 0"))

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filters, ([0, *range(15)], range(13), range(12), range(12)), strict=True
    ):
        output_df = materialize(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes and collect_doc_ids(output_df) == list(
            expected_ids
        )
        docs = output_df

    redacted = f"{message_body} [EMAIL] token = '[SECRET]'"
    assert collect_sorted_rows(docs.filter("doc_id = 10"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    encoded = encode(spark, docs.filter("doc_id = 10"), str(tmp_path)).collect()
    assert [row.ids for row in encoded] == [
        Tokenizer.from_file(word_tokenizer).encode(redacted).ids
    ]


def test_all_null_rows_produce_empty_output(spark, tmp_path):
    write_table(tmp_path, "documents", [(), ()])
    write_table(tmp_path, "benchmark", [()])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result_df.isEmpty()
    )
