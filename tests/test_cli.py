"""End-to-end CLI tests, from the configuration file to a run's output files."""

import json
import uuid

import pytest

from ledgermend.cli import main
from ledgermend.schemas import VENDOR_RULE
from ledgermend.services import HttpService
from ledgermend.settings import Settings
from tests.support import (
    read_part_lines,
    payment,
    make_payments_df,
    make_rules_df,
    write_tables,
)

# The URL, username and environment variable name are test placeholders.
POSTING_CONFIG = """
[posting]
url = "https://posting.example.test/pay"
username = "clerk"
password_env = "EXAMPLE_PASSWORD"
limits = { threads = 2 }
"""


@pytest.fixture
def configure(spark, tmp_path):
    """Set up three eligible payments and return a config writer that accepts extra sections."""
    payments = [
        payment(1),
        payment(2),
        payment(3),
        payment(4, billing_application_cd="X"),
    ]
    rules = [("PORTAL", "WEB", VENDOR_RULE)]
    write_tables(tmp_path, payment=payments, payment_process_rule_ref=rules)

    def write_config(extra_sections=""):
        folders_section = (
            f'[folders]\ntables = "{tmp_path}"\noutput = "{tmp_path}/out"\n'
        )
        requests_section = '[requests]\norigin_address = "192.0.2.9"\n'
        (tmp_path / "job.toml").write_text(
            folders_section + requests_section + extra_sections
        )
        return str(tmp_path / "job.toml")

    return write_config


def read_staged_vendor_ids(run_dir):
    requests = map(json.loads, read_part_lines(run_dir / "requests"))
    return [
        request["requestInfo"]["paymentInfo"]["vendorPaymentId"] for request in requests
    ]


def test_prepare_then_send(configure, tmp_path, capsys):
    run_args = [configure(), "--run", "5", "--rehearse"]
    main(["prepare", *run_args])
    assert "3 requests are staged" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["send", *run_args])
    main(["send", *run_args, "--approve"])
    assert "transport_error" in capsys.readouterr().out
    assert len(read_part_lines(tmp_path / "out/rehearsals/run-5/final_script")) == 2
    assert not (tmp_path / "out/runs").exists()


def test_export_with_custom_criteria_then_replay(configure, tmp_path, capsys):
    config_path = configure(
        '[criteria]\nbilling_application = "X"\ncreated_from = 2025-03-01'
    )
    main(["export", config_path, "--run", "1"])
    assert read_staged_vendor_ids(tmp_path / "out/runs/run-1") == ["V4"]
    requests_path = f"{tmp_path}/out/runs/run-1/requests"
    main(
        ["replay", config_path, "--run", "1", "--rehearse", "--requests", requests_path]
    )
    assert "posted" in capsys.readouterr().out


def test_prepare_with_configured_query(configure, tmp_path):
    query = '[query]\ntext = "FROM payment |> WHERE payment_id > :above"\nvalues = { above = 2 }'
    main(["prepare", configure(query), "--run", "1", "--rehearse"])
    assert read_staged_vendor_ids(tmp_path / "out/rehearsals/run-1") == ["V3", "V4"]


def test_prepare_from_jdbc_source(spark, configure, tmp_path, monkeypatch):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    payments_df = make_payments_df(spark, payment(8), payment(9))
    for name, df in (
        ("payment", payments_df),
        ("payment_process_rule_ref", make_rules_df(spark)),
    ):
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    monkeypatch.setenv("EXAMPLE_PASSWORD", "unused")
    db_section = (
        f'[database]\nurl = "{url}"\nuser = "app"\npassword_env = "EXAMPLE_PASSWORD"\n'
    )

    with pytest.raises(ValueError, match="run `extract` first"):
        main(["prepare", configure(db_section), "--run", "1", "--rehearse"])
    main(["extract", configure(db_section)])
    main(["prepare", configure(db_section), "--run", "1", "--rehearse"])
    assert read_staged_vendor_ids(tmp_path / "out/rehearsals/run-1") == ["V8", "V9"]

    query = '[query]\nin_database = true\ntext = "SELECT * FROM payment WHERE payment_id > 8;"'
    main(["prepare", configure(db_section + query), "--run", "2", "--rehearse"])
    assert read_staged_vendor_ids(tmp_path / "out/rehearsals/run-2") == ["V9"]


def test_password_is_required_and_read_from_environment(configure, monkeypatch):
    settings = Settings.load(configure(POSTING_CONFIG))
    with pytest.raises(ValueError, match="user name and a password"):
        settings.posting()
    monkeypatch.setenv("EXAMPLE_PASSWORD", "not-a-secret")
    service, limits = settings.posting()
    assert service == HttpService(
        "https://posting.example.test/pay", "clerk", "not-a-secret"
    )
    assert (limits.timeout_seconds, limits.threads) == (30, 2)


def test_live_replay_requires_posting_service(configure, tmp_path):
    with pytest.raises(ValueError, match=r"no \[posting\] section"):
        main(["replay", configure(), "--run", "1", "--requests", str(tmp_path)])


def test_queries_are_listed_and_run_by_name(spark, configure, tmp_path, capsys):
    main(["queries"])
    assert "age_failed_backlog: Show how long" in capsys.readouterr().out
    main(
        ["query", "age_failed_backlog", str(tmp_path), "--output", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2
