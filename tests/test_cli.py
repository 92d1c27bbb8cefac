import pytest
from tellerline.cli import main
from tests.support import (
    APRIL,
    BASE_CARD_NUM,
    DAY,
    collect_by_key,
    card,
    numbered,
    write_bank,
)


def test_run_forwards_options_and_writes_result(spark, tmp_path):
    payment = {
        "card_num": BASE_CARD_NUM,
        "transfer_value": 50,
        "time_stamp": APRIL - DAY,
    }
    bank = write_bank(tmp_path, cards=[card(1)], card_transactions=numbered([payment]))
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "velocity_as_of",
            "--tables",
            bank,
            "--as-of",
            "2025-04-10",
            "--result",
            result_path,
        ]
    )
    assert collect_by_key(
        spark.read.parquet(result_path), "card_num", "recent_spend", "history_spend"
    ) == {BASE_CARD_NUM: (0, 50)}


def test_run_rejects_unsupported_job_options():
    with pytest.raises(SystemExit, match="takes no output or settings"):
        main(
            [
                "run",
                "available_funds",
                "--tables",
                "bank",
                "--output",
                "books",
                "--fraud-threshold",
                "2",
            ]
        )
