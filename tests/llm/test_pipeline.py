"""The pipeline removes injected PII, duplicates and contamination, and keeps clean documents."""

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from logsieve.llm.encoders import BYTE_LEVEL_FILE
from tests.builders import frame
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def run(spark, data_dir: Path, rows: list[dict], benchmark_rows: list[dict]):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    frame(spark, benchmark_rows, BENCHMARK_SCHEMA).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir), work=str(data_dir / "work"))


def test_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 100) for _ in range(20)]
    benchmark_text = generate_text(rng, 30)
    # The email address is synthetic.
    pii_text = f"{generate_text(rng, 50)} jo.doe@example.com"
    injected_texts = [
        pii_text,
        clean_texts[0],
        clean_texts[1] + " ka",
        f"{generate_text(rng, 50)} {benchmark_text}",
    ]
    rows = (
        make_documents(clean_texts)
        + make_documents(injected_texts, first_id=100)
        + make_edge_case_rows()
    )
    first_pieces = (
        run(spark, tmp_path, rows, [{"item_id": 1, "text": benchmark_text}])
        .where("piece = 0")
        .collect()
    )

    doc_ids_with_letters = [None, -5, 9004, 9005, 9006, 9007, 2**40]
    assert sorted((row.doc_id for row in first_pieces), key=str) == sorted(
        [*range(20), 100, *doc_ids_with_letters], key=str
    )
    (token_ids,) = (
        np.frombuffer(row.ids, "<u4") for row in first_pieces if row.doc_id == 100
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE))
    )
    text = tokenizer.decode(token_ids[:-1].tolist())
    assert (
        len(text) == len(pii_text)
        and text.endswith("@example.com")
        and "jo.doe" not in text
    )


def test_handles_empty_tables_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    assert run(spark, tmp_path, [], []).count() == 0
    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert (
        "sequence_id"
        in corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").columns
    )
