"""End-to-end tests for the CLI commands, from input files to output files."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest

from evenkeel.catalog import QUERIES, load_sql
from evenkeel.cli import main
from evenkeel.plans.stake.publishing import PublishedHistoryTable
from tests.support.compare import assert_same_rows, run_sql
from tests.support.faults import stopped_before_counting
from tests.support.frames import collect_sorted_rows

MINER_ARGS = "--miner-pages {data}/miner_pages.parquet"
PRICE_ARGS = "--price-pages {data}/price_pages.parquet"
SUBNET_ARGS = "--subnet-table {data}/tracked_subnets.parquet"
HISTORY_PATH = "{data}/miner_history.parquet"
SNAPSHOT_ARGS = "--input {data}/snapshot_shards.parquet"
UPDATE_ARGS = "{data}/validator_updates.parquet --start-from {data}/validators.parquet"
OUTPUT_ARGS = "--output {out}/result"
IN_PLACE_ARGS = "--table {out}/result"
STREAM_ARGS = "--table {out}/live " + OUTPUT_ARGS

# Maps each command line to the query whose rows it should write to {out}/result.
COMMAND_LINES = {
    f"follow-miner-feed subnet-value {STREAM_ARGS}"
    " --inbox {data}/miner_observations.parquet {data}/price_ticks.parquet": "stream_subnet_value",
    f"follow-miner-pages {STREAM_ARGS} {PRICE_ARGS} {SUBNET_ARGS}"
    " --inbox {data}/miner_pages.parquet": "stream_miner_history",
    f"follow-miner-feed latest-miner-state {STREAM_ARGS} --files-per-batch 1"
    " --inbox {data}/miner_observations.parquet": "stream_latest_miner_state",
    f"follow-validator-updates {STREAM_ARGS} --files-per-batch 1"
    f" --inbox {UPDATE_ARGS}": "stream_entity_counts",
    f"build-miner-history {MINER_ARGS} {PRICE_ARGS} {SUBNET_ARGS} {OUTPUT_ARGS}": "miner_history_build",
    f"backfill-miner-history {MINER_ARGS} {PRICE_ARGS} {SUBNET_ARGS} {OUTPUT_ARGS}": "miner_history_build",
    f"build-prices {PRICE_ARGS} {OUTPUT_ARGS}": "daily_price_lookup",
    f"ingest-miner-pages {MINER_ARGS} {OUTPUT_ARGS}": "miner_page_files_ingest",
    f"quarantine-miner-records {MINER_ARGS} {OUTPUT_ARGS}": "miner_record_quarantine",
    f"normalize-emission --input {HISTORY_PATH} {OUTPUT_ARGS}": "normalized_emission",
    f"normalize-emission --input {HISTORY_PATH} {OUTPUT_ARGS}"
    " --per-subnet --subnets 64 64 0 1 2 9000": "subnet_normalized_emission",
    f"incentive-gini --input {HISTORY_PATH} {OUTPUT_ARGS}": "incentive_gini",
    f"build-entity-history {SNAPSHOT_ARGS} --mode lenient {OUTPUT_ARGS}": "entity_history_build",
    f"query nakamoto_thresholds --data-dir {{data}} {OUTPUT_ARGS}": "nakamoto_thresholds",
    f"upsert-miner-history {MINER_ARGS} {PRICE_ARGS} {SUBNET_ARGS} {IN_PLACE_ARGS}"
    f" --start-from {HISTORY_PATH}": "miner_history_upsert",
    f"reprice-miner-history {PRICE_ARGS} {IN_PLACE_ARGS} --start-from {HISTORY_PATH}": "miner_history_reprice",
    f"extend-entity-history {SNAPSHOT_ARGS} --mode lenient --end 2025-08-24 {IN_PLACE_ARGS}"
    " --start-from {data}/entity_history.parquet": "entity_history_extend",
    f"upsert-validators {IN_PLACE_ARGS} --input {UPDATE_ARGS}": "validators_upsert",
    f"refresh-gini-series --input {HISTORY_PATH} {IN_PLACE_ARGS}"
    " --observations {data}/miner_observations.parquet": "incentive_gini_refresh",
    f"backfill-owners {MINER_ARGS} {IN_PLACE_ARGS} --start-from {HISTORY_PATH}"
    " --observations {data}/miner_observations.parquet": "miner_history_owner_backfill",
    f"event-study --input {HISTORY_PATH} {OUTPUT_ARGS}"
    " --validators {data}/validators.parquet": "pricing_effect_study",
}
AUDIT_COLUMNS = {"origin", "repriced"}


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    """Return a CLI runner that replaces {data} and {out} with the data and output directories."""
    return lambda line, out_dir="": main(
        line.format(data=odd_dir, out=out_dir).split(), spark
    )


@pytest.fixture(scope="module")
def started(run, tmp_path_factory):
    """Map each command to (output dir, future). Small jobs mostly wait, so run them in parallel."""
    out_dirs = {line: tmp_path_factory.mktemp("command") for line in COMMAND_LINES}
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            line: (out_dir, pool.submit(run, line, out_dir))
            for line, out_dir in out_dirs.items()
        }


@pytest.mark.parametrize("line", COMMAND_LINES, ids=lambda line: line.split()[0])
def test_command_output_matches_reference_query(spark, odd_dir, started, line):
    out_dir, future = started[line]
    future.result()
    expected = run_sql(load_sql(COMMAND_LINES[line]), odd_dir)
    columns = [name for name in expected.column_names if name not in AUDIT_COLUMNS]
    result_df = spark.read.parquet(str(out_dir / "result")).select(*columns)
    assert_same_rows(result_df.toArrow(), expected.select(columns))


def test_reward_report_filters_by_date_range_and_subnets(run, tmp_path, capsys):
    date_args = "--start 2025-02-06 --end 2025-02-20"
    run(
        f"reward-report {MINER_ARGS} {PRICE_ARGS} {date_args} --subnets 64 3 --output-dir {{out}}",
        tmp_path,
    )
    history = pd.read_parquet(tmp_path / "miner_history")
    assert set(history.netuid) == {3, 64}
    assert set(history.date.astype(str)) == {"2025-02-06", "2025-02-13"}
    assert "normalized_emission" in capsys.readouterr().out


def test_concentration_accepts_arbitrary_table(run, tmp_path):
    args = "--amount c_acctbal --by c_mktsegment --threshold 0.51"
    run(
        f"concentration --input {{data}}/customer.parquet {args} {OUTPUT_ARGS}",
        tmp_path,
    )
    tie_row = pd.read_parquet(tmp_path / "result").set_index("c_mktsegment").loc["tie"]
    assert (tie_row.holder_count, tie_row.nakamoto, tie_row.top_share) == (4, 2, 0.33)


def test_strict_mode_is_the_default(run, tmp_path):
    with pytest.raises(Exception, match=r"invalid \w+ in shard"):
        run(f"build-entity-history {SNAPSHOT_ARGS} {OUTPUT_ARGS}", tmp_path)


def test_rejects_output_path_that_would_overwrite_input(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("normalize-emission --input {out}/history --output {out}/", tmp_path)
    assert "would destroy" in capsys.readouterr().err


def test_snapshot_to_daily_csv_pipeline(run, tmp_path, capsys):
    # Synthetic credentials: one entity with three validators and another with one.
    records = [
        {"withdrawal_credentials": name, "activation_epoch": "0"} for name in "aaab"
    ]
    (tmp_path / "snapshot.json").write_text(json.dumps({"data": records}))
    for line in (
        "archive-snapshot --input {out}/snapshot.json --layout document --output {out}/archive",
        "stake-report --input {out}/archive --layout archive --output-dir {out}",
        "stake-concentration --input {out}/entity_history --threshold 0.8 --output {out}/csv",
    ):
        run(line, tmp_path)

    (csv_path,) = (tmp_path / "csv").glob("*.csv")
    daily = pd.read_csv(csv_path)
    assert len(daily) == 183 and set(daily.nakamoto_80) == {2}
    assert capsys.readouterr().out.count("0.2500") == 2


def test_truncated_snapshot_leaves_existing_table_unchanged(spark, run, tmp_path):
    # Synthetic records: a valid one with a nested index, one with a null owner, and two invalid.
    snapshot_json = (
        '{"data":[{"index":"7","validator":{"index":0,"exit_epoch":9}},'
        '{"withdrawal_credentials":null},{"index":8,"exit_epoch":null},3],"meta":{"a":1}}'
    )
    line = f"load-snapshot --input {{out}}/snapshot.json {OUTPUT_ARGS}"
    snapshot_path = tmp_path / "snapshot.json"
    snapshot_path.write_text(snapshot_json)
    run(line, tmp_path)
    snapshot_path.write_text(snapshot_json[:-1])
    with pytest.raises(
        SystemExit, match="nothing was stored: .*snapshot.json breaks off"
    ):
        run(line, tmp_path)

    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(
        result_df, "pos", "valid", "validator_index", "entity_id", "exit_epoch"
    ) == [
        (0, True, 7, "unknown", 9),
        (1, True, None, None, 2**64 - 1),
        (2, False, None, None, None),
        (3, False, None, None, None),
    ]


def test_publish_rejects_corrupt_snapshot_and_keeps_rows_if_interrupted(
    spark, run, tmp_path
):
    line = f"publish-snapshot {SNAPSHOT_ARGS} {IN_PLACE_ARGS} --start-from {{data}}/entity_history.parquet"
    with pytest.raises(SystemExit, match="nothing was published"):
        run(line, tmp_path)
    table = PublishedHistoryTable(spark, str(tmp_path / "result"))
    original_rows = collect_sorted_rows(table.read())
    assert original_rows and not spark.read.parquet(table.report_path).isEmpty()
    with stopped_before_counting(tmp_path):
        run(f"{line} --policy skip", tmp_path)
    assert collect_sorted_rows(table.read()) == original_rows
    run(f"{line} --policy skip", tmp_path)
    assert collect_sorted_rows(table.read()) != original_rows


def test_consolidation_preserves_total_row_count_across_outputs(
    spark, run, odd_dir, tmp_path
):
    run(
        f"consolidate-miner-history --input {HISTORY_PATH} {HISTORY_PATH} {OUTPUT_ARGS}",
        tmp_path,
    )
    output_dfs = (
        spark.read.parquet(str(path)) for path in (tmp_path / "result").iterdir()
    )
    input_count = spark.read.parquet(f"{odd_dir}/miner_history.parquet").count()
    assert sum(df.count() for df in output_dfs) == 2 * input_count


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(QUERIES)


def test_queries_and_inspect_commands(run, capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run("inspect --input {data}/validators.parquet --order validator_index --rows 1")
    stdout = capsys.readouterr().out
    assert "|399 " in stdout and "exit_epoch: decimal(20,0)" in stdout
