"""The command-line entry point runs a job end to end on files."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_bigram_count_from_the_command_line(tmp_path):
    corpus = tmp_path / "corpus"
    corpus.mkdir()
    # A tiny made-up corpus.
    (corpus / "a.txt").write_text("the word count\nword count word count\n")
    out = tmp_path / "out"
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    run = subprocess.run(
        [sys.executable, "-m", "tally.jobs", "bigram_count", str(corpus), str(out)],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    lines = []
    for part in sorted(out.glob("part-*")):
        lines += part.read_text().splitlines()
    assert sorted(lines) == ["count word\t1", "the word\t1", "word count\t3"]
    again = subprocess.run(
        [sys.executable, "-m", "tally.jobs", "bigram_count", str(corpus), str(out)],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600,
    )
    assert again.returncode != 0


def test_unknown_job_prints_usage():
    run = subprocess.run(
        [sys.executable, "-m", "tally.jobs", "nothing"],
        cwd=ROOT, env=dict(os.environ, PYTHONPATH=str(ROOT)), capture_output=True, text=True, timeout=120,
    )
    assert run.returncode == 2 and "bigram_count" in run.stderr
