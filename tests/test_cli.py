from datetime import date

import pytest

from patronage import Boosting, Offer, Selection, Settings, cli
from patronage.jobs import discover_jobs
from tests.support import assert_rows_equal

CUTOFF = date(2018, 2, 28)


def test_job_runs_with_settings_file_and_cli_overrides(
    spark, worked_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    (tmp_path / "settings.toml").write_text(
        "reference_date = 2018-02-28\nhorizon_days = 1\n"
    )
    options = [
        "--settings",
        f"{tmp_path}/settings.toml",
        "--set",
        "horizon_days=365",
        "--result-dir",
        str(tmp_path),
    ]
    cli.main(["future_spend_labels", "--data-dir", worked_dir, *options])
    labels = spark.read.parquet(f"{tmp_path}/future_spend_labels.parquet").where(
        "future_orders > 0"
    )
    assert_rows_equal(
        labels, [("U1", 33.0, 1, CUTOFF, 365), ("U3", 0.0, 1, CUTOFF, 365)]
    )


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "ingest_csv_files --output-dir o --paths x=a=b.csv y=c",
            {"paths": {"x": "a=b.csv", "y": "c"}},
        ),
        (
            "customer_tier_labeling --data-dir i --output-dir o --score-date 2018-02-28",
            {"score_date": CUTOFF},
        ),
        ("customer_lookup --data-dir in --keys a b", {"keys": ["a", "b"]}),
        (
            "uplift_evaluation --data-dir in --no-charge-control",
            {"charge_control": False},
        ),
        (
            "clv_score_backfill --data-dir i --output-dir o --dates 2018-02-28",
            {"dates": [CUTOFF]},
        ),
        ("top_scores --data-dir in --count 3", {"count": 3}),
    ],
)
def test_cli_options_match_job_signature(command, expected):
    parsed = vars(cli.build_parser().parse_args(command.split()))
    assert {name: parsed[name] for name in expected} == expected


def test_applies_nested_overrides_and_rejects_invalid_settings():
    overridden = cli.apply_overrides(
        Settings(), {"boosting": {"trees": 50}, "selection": {"segments": [1]}}
    )
    assert overridden == Settings(
        boosting=Boosting(trees=50), selection=Selection(segments=(1,))
    )
    marketing = {
        "strategies": {"3": "call"},
        "offers": {"Top 5%": {"policy_code": "GIFT", "expected_cost": 9}},
    }
    assert cli.apply_overrides(Settings(), marketing) == Settings(
        strategies={3: "call"}, offers={"Top 5%": Offer("GIFT", 9)}
    )
    with pytest.raises(ValueError, match="Unknown settings: margin"):
        cli.apply_overrides(Settings(), {"margin": 0.4})
    with pytest.raises(ValueError, match="reference_date cannot be '2018-02-28'"):
        cli.apply_overrides(Settings(), {"reference_date": "2018-02-28"})


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
