"""Test the corpus commands in a separate Spark session, with task retries and without the package on the workers."""

import subprocess
import sys
from pathlib import Path

import pandas as pd

import tagrip

# Simulate executor loss: each task that writes files fails on its first attempt after one file, forcing a retry.
SCRIPT = """
import sys
from contextlib import contextmanager
sys.path.insert(0, {root!r})
from pyspark import TaskContext
from tagrip.cli import main
from tagrip.llm import commands, queries, token_files, warc
from tagrip.llm.files import publishing
from tagrip.session import build_session

def publishing_until_lost(folder, name):
    with publishing(folder, name) as file:
        yield file
    if TaskContext.get().attemptNumber() == 0:
        raise ConnectionError("the executor was lost")

warc.publishing = token_files.publishing = contextmanager(publishing_until_lost)
build_session("local[2,3]", {{"spark.sql.shuffle.partitions": "2"}})
for call in {calls!r}:
    main(call, (commands, queries))
"""


def test_commands_recover_from_task_failures_without_package_installed(
    tables, tmp_path
):
    data_dir = tables("sf0.001")
    cli_calls = [
        ["archive", data_dir, "archives"],
        ["rewrite_archives", "archives", "rewritten"],
        ["encode", data_dir, "tokens"],
        ["decode", "tokens", "--output", "decoded"],
        ["deduplicate", data_dir],
        ["mix", data_dir, '{"src0": 1}'],
        *(
            [name, data_dir]
            for name in (
                "redact",
                "cut_benchmark",
                "token_counts",
                "toxicity_scores",
                "document_quality",
            )
        ),
    ]
    script = SCRIPT.format(root=str(Path(tagrip.__file__).parents[1]), calls=cli_calls)
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert (
        result.returncode == 0 and "the executor was lost" in result.stderr
    ), result.stderr[-3000:]

    for output_dir, pattern in (
        ("archives", "*.gz"),
        ("rewritten", "*.gz"),
        ("tokens", "*.rans"),
    ):
        manifest_files = pd.read_parquet(tmp_path / output_dir / "manifest")["name"]
        assert sorted(manifest_files) == sorted(
            path.name for path in (tmp_path / output_dir).glob(pattern)
        )
    pages, docs = (
        pd.read_parquet(f"{data_dir}/{name}.parquet") for name in ("pages", "documents")
    )
    assert pd.read_parquet(tmp_path / "rewritten/manifest")["records"].sum() == len(
        pages
    )
    assert sorted(pd.read_parquet(tmp_path / "decoded")["doc_id"]) == sorted(
        docs["doc_id"]
    )
