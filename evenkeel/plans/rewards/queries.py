"""Entry points that run the reward analyses and jobs on a data directory with default parameters.

The data directory is never modified. Jobs write to a new path in the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel import schemas
from evenkeel.calendars import REWARD_CALENDAR
from evenkeel.plans.rewards import (
    emission,
    history,
    inequality,
    jobs,
    miners,
    owners,
    ownership,
    prices,
    records,
    subnets,
    upkeep,
)
from evenkeel.sources.pages import read_miner_pages, write_response_log
from evenkeel.sources.tables import load_table, read_miner_history, table_path
from evenkeel.sources.workspace import new_scratch_path


def _load_collection_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("miner_pages", "price_pages", "tracked_subnets")
    return [load_table(spark, data_dir, name) for name in table_names]


def miner_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the weekly miner history, with valuations, from saved responses."""
    output_path = new_scratch_path(spark, "miner_history")
    return jobs.build_miner_history(
        *_load_collection_inputs(spark, data_dir), output_path
    )


def miner_history_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly miner history, with valuations, from the continuous feeds."""
    return history.miner_history_from_feed(
        load_table(spark, data_dir, "miner_observations"),
        load_table(spark, data_dir, "price_ticks"),
    )


def daily_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price lookup table, with one price per subnet and request date."""
    price_pages = load_table(spark, data_dir, "price_pages")
    return jobs.build_price_table(price_pages, new_scratch_path(spark, "prices"))


def miner_page_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the miner responses partitioned by date, then ingest them into a typed record table."""
    scratch_dir = new_scratch_path(spark, "miner_pages")
    write_response_log(
        load_table(spark, data_dir, "miner_pages"), f"{scratch_dir}/responses"
    )
    miner_pages = read_miner_pages(spark, f"{scratch_dir}/responses", layout="log")
    return jobs.ingest_miner_pages(miner_pages, f"{scratch_dir}/records")


def reward_report_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-date emission and concentration report from saved responses."""
    output_path = new_scratch_path(spark, "reward_report")
    return jobs.reward_report(*_load_collection_inputs(spark, data_dir), output_path)


def miner_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the saved responses into a copy of the miner history."""
    table = upkeep.history_table(
        spark, new_scratch_path(spark, "miner_history"), origin=schemas.STRING
    )
    stored_history = load_table(spark, data_dir, "miner_history")
    table.overwrite(stored_history.withColumn("origin", lit("stored")))
    upkeep.upsert_history(
        table, history.miner_history(*_load_collection_inputs(spark, data_dir))
    )
    return table.read()


def miner_history_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fallback prices with collected prices in a copy of the miner history."""
    output_path = new_scratch_path(spark, "miner_history")
    table = upkeep.history_table(spark, output_path, repriced=schemas.BOOLEAN)
    stored_history = load_table(spark, data_dir, "miner_history")
    table.overwrite(stored_history.withColumn("repriced", lit(False)))
    upkeep.reprice_history(
        table, records.daily_prices(load_table(spark, data_dir, "price_pages"))
    )
    return table.read()


def miner_history_owner_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the owner columns in a copy of the miner history."""
    table = upkeep.history_table(spark, new_scratch_path(spark, "miner_history"))
    table.overwrite(load_table(spark, data_dir, "miner_history"))
    sources = (
        load_table(spark, data_dir, name)
        for name in ("miner_pages", "miner_observations")
    )
    return ownership.backfill_owners(table, ownership.daily_owners(*sources))


def miner_history_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping collection runs and write one row per miner and date."""
    stored_history = load_table(spark, data_dir, "miner_history")
    return jobs.consolidate_history(
        stored_history, new_scratch_path(spark, "consolidated")
    )


def miner_history_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history in two runs, the first stopping halfway, and summarize the result."""
    inputs = _load_collection_inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "miner_history")
    midpoint_date = REWARD_CALENDAR.dates[REWARD_CALENDAR.size // 2 - 1]
    upkeep.backfill_history(*inputs, output_path, stop_after=midpoint_date)
    upkeep.backfill_history(*inputs, output_path)
    return history.subnet_totals(upkeep.history_table(spark, output_path).read())


def incentive_gini_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gini series from the history, then recompute the dates with feed observations."""
    stored_history = load_table(spark, data_dir, "miner_history")
    series_table = upkeep.gini_series_table(
        spark, new_scratch_path(spark, "gini_series")
    )
    upkeep.store_gini_series(series_table, stored_history)
    upkeep.refresh_gini_series(
        series_table, stored_history, load_table(spark, data_dir, "miner_observations")
    )
    return series_table.read()


def normalized_emission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rewarded miner's allocation of the daily budget."""
    stored_history = read_miner_history(spark, table_path(data_dir, "miner_history"))
    return jobs.normalize_emission(
        stored_history, new_scratch_path(spark, "normalized_emission")
    )


def subnet_normalized_emission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rewarded miner's allocation of its subnet's budget, for the tracked subnets."""
    stored_history = load_table(spark, data_dir, "miner_history")
    tracked_history = history.filter_subnets(
        stored_history, load_table(spark, data_dir, "tracked_subnets")
    )
    output_path = new_scratch_path(spark, "normalized_emission")
    return jobs.normalize_subnets(
        tracked_history.select(stored_history.columns), output_path
    )


def emission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean reported daily emission with normalized emission."""
    return emission.emission_reconciliation(
        load_table(spark, data_dir, "miner_history")
    )


def emission_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and normalized emission with the network's daily maximum over time."""
    return emission.emission_series(load_table(spark, data_dir, "miner_history"))


def emission_unit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows whose emission seems to be in the wrong unit."""
    return emission.emission_unit_outliers(load_table(spark, data_dir, "miner_history"))


def incentive_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of rewards for each sampled date."""
    stored_history = read_miner_history(spark, table_path(data_dir, "miner_history"))
    return inequality.incentive_gini(stored_history)


def incentive_gini_without_epsilon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard reward Gini (no epsilon), which is valid for any number of miners."""
    return inequality.incentive_gini(
        load_table(spark, data_dir, "miner_history"), epsilon=0.0
    )


def incentive_gini_low_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reward Gini, excluding slots that are likely validators."""
    return inequality.incentive_gini_low_trust(
        load_table(spark, data_dir, "miner_history")
    )


def reward_theil_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the Theil index of rewards into between-subnet and within-subnet components."""
    return inequality.reward_theil_decomposition(
        load_table(spark, data_dir, "miner_history")
    )


def rolling_reward_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of rewards summed over a rolling four-week window."""
    return inequality.rolling_reward_gini(load_table(spark, data_dir, "miner_history"))


def stake_decile_reward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stake decile's share of rewards per date, from lowest stake to highest."""
    return inequality.stake_decile_reward_share(
        load_table(spark, data_dir, "miner_history")
    )


def reward_progressivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether rewards disproportionately favor high-stake miners."""
    return inequality.reward_progressivity(load_table(spark, data_dir, "miner_history"))


def subnet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reward concentration within each subnet."""
    return subnets.subnet_concentration(load_table(spark, data_dir, "miner_history"))


def subnet_gini_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each subnet's Gini to a daily series."""
    return subnets.subnet_gini_daily_fill(load_table(spark, data_dir, "miner_history"))


def pre_post_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subnet's concentration before and after subnet prices were introduced."""
    return subnets.pre_post_concentration(load_table(spark, data_dir, "miner_history"))


def gini_participation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each subnet's Gini with its miner count."""
    return subnets.gini_participation_correlation(
        load_table(spark, data_dir, "miner_history")
    )


def sampling_day_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Gini on each sampled day with the other days of its week."""
    return subnets.sampling_day_bias(load_table(spark, data_dir, "miner_observations"))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rewards with performance and with stake."""
    return subnets.score_correlations(load_table(spark, data_dir, "miner_history"))


def hotkey_reward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum normalized rewards per hotkey."""
    return miners.hotkey_reward_totals(load_table(spark, data_dir, "miner_history"))


def top_miners_by_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five miners by incentive per date and subnet."""
    return miners.top_miners_by_subnet(load_table(spark, data_dir, "miner_history"))


def slot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots whose hotkey changed week over week."""
    return miners.slot_turnover(load_table(spark, data_dir, "miner_history"))


def miner_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention of rewarded miners, with cohorts defined by first reward date."""
    return miners.miner_cohort_retention(load_table(spark, data_dir, "miner_history"))


def incentive_rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week rank correlation of incentives in each subnet."""
    return miners.incentive_rank_persistence(
        load_table(spark, data_dir, "miner_history")
    )


def owner_incentive_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare owner-level and miner-level reward concentration."""
    return owners.owner_incentive_gini(
        load_table(spark, data_dir, "miner_observations")
    )


def owner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the owners that have held the same hotkey."""
    return owners.owner_clusters(load_table(spark, data_dir, "miner_observations"))


def cluster_reward_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reward concentration among clusters of owners."""
    return owners.cluster_reward_concentration(
        load_table(spark, data_dir, "miner_observations")
    )


def subnet_owner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnet pairs with high owner overlap."""
    return owners.subnet_owner_overlap(
        load_table(spark, data_dir, "miner_observations")
    )


def observation_asof_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each observation at the price as of its timestamp."""
    return prices.observation_asof_valuation(
        load_table(spark, data_dir, "miner_observations"),
        load_table(spark, data_dir, "price_ticks"),
    )


def price_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's last-received price with its closing and time-weighted prices."""
    return prices.price_arrival_audit(load_table(spark, data_dir, "price_ticks"))
