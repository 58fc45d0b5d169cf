"""End-to-end CLI tests, from a folder of PDFs to predictions."""

import json

import pytest

from scopesift import cli
from tests.support import make_pdf


@pytest.fixture
def run(spark, monkeypatch, capsys, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command):
        exit_code = cli.main([*command.split(), "--output", f"{tmp_path}/out"])
        captured = capsys.readouterr()
        return json.loads(captured.out) if exit_code == 0 else (exit_code, captured.err)

    return run_command


def test_pipeline_from_pdfs_to_predictions(run, tmp_path):
    # The reports and validation sentences are synthetic.
    for number in range(60):
        line = (
            "Scope 3 supplier freight was reported"
            if number % 3 == 0
            else "Scope 1 boiler fuel fell"
        )
        (tmp_path / f"report_{number}_LSE_2021.pdf").write_bytes(make_pdf([[line]]))
    (tmp_path / "broken.pdf").write_bytes(b"")
    (tmp_path / "check.csv").write_text(
        'text_excerpt,label\n"Freight, by supplier",1\nOnly boiler fuel,0\n'
    )
    output_dir = tmp_path / "out"

    assert run(f"extract --pdfs {tmp_path}") == {"files": 61, "unreadable": 1}
    assert run(f"label --corpus {output_dir}/texts") == {
        "scope3_current": 20,
        "scope12_only": 40,
    }
    assert (
        run(f"dataset --corpus {output_dir}/texts --cap none")["rows_per_label"] == 30
    )
    assert run(f"intake --csv {tmp_path}/check.csv") == {"rows": 2}
    summary = run(
        f"train --train {output_dir}/dataset --validation {tmp_path}/check.csv"
    )
    assert list(summary.values()) == [60, ["LSE"], 1.0, 1.0, 1.0, 1.0]
    assert run(f"classify --corpus {output_dir}/texts --model {output_dir}/model") == {
        "reports": 60,
        "disclosing": 20,
    }


def test_commands_run_on_standard_tables(run, awkward):
    assert run(f"collect --tables {awkward} --compact")["texts"] == 7
    assert run(f"merge --tables {awkward} --run 2") == {
        "kept": 6,
        "replaced": 1,
        "inserted": 3,
    }
    assert run(f"merge --tables {awkward} --run 3") == {"kept": 6, "replaced": 4}
    assert run(f"stream reports --tables {awkward} --compact-every 1") == {"rows": 5}
    assert run(f"query crawl_funnel --tables {awkward}")["rows"] == 4
    classify_command = f"classify --corpus {awkward}/text_files.parquet --model {awkward}/saved_model.parquet"
    assert (
        run(f"{classify_command} --stop-words {awkward}/stop_words.parquet")["reports"]
        == 14
    )


def test_invalid_input_prints_error_and_exits_with_code_1(run, tmp_path):
    assert run(f"dataset --corpus {tmp_path}/absent") == (
        1,
        f"error: No '.txt' files at {tmp_path}/absent\n",
    )
    (tmp_path / "only.txt").write_text("Scope 3")
    exit_code, message = run(f"dataset --corpus {tmp_path}")
    assert exit_code == 1 and "too small" in message
