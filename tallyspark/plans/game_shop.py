"""Game shop monetisation: payers, purchases, items, races and spend tiers.

Inputs are ``players`` (one row per player) and ``purchases`` (one row per
transaction, with exact copies of some rows; one player makes a large share of
all purchases). Purchases are always de-duplicated by ``transaction_id`` first
(a shuffle on a unique, evenly spread key) and reduced to one row per player
before they meet ``players``, so the hot player is a single row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.expressions import coerce_date, ratio, round_half_up
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.profiling import column_profile, incomplete_rows, key_check, value_frequencies
from tallyspark.operators.quantiles import quantile_columns
from tallyspark.operators.ranking import ensure_checkpoint_dir, equal_count_tiers
from tallyspark.operators.relational import deal_by_key, gap_days
from tallyspark.plans.sqlcheck import TRANSACTIONS_CTE, half_up
from tallyspark.sources.published import publish, tables_folder
from tallyspark.sources.tables import read_table

# Player code columns profiled for their distinct values.
PLAYER_CODE_COLUMNS = ("class_id", "ch_id", "race_id", "loc_id", "server", "pers_gender")
# Frequency tier labels, from the shortest mean gap between purchases to the longest.
FREQUENCY_LABELS = ("high", "moderate", "low")


def transactions(purchases: DataFrame) -> DataFrame:
    """Each transaction once (repeated rows of a transaction are identical).

    Nearly every row has an id of its own, so rows are dealt by id before they are compared.
    """
    return deal_by_key(purchases, ["transaction_id"], purchases.count()).dropDuplicates(["transaction_id"])


def positive_purchases(purchases: DataFrame) -> DataFrame:
    """Transactions with amount > 0, with the purchase date parsed.

    Repeated rows of a transaction are identical copies, so the amount filter
    can run before de-duplication and reach the Parquet scan.
    """
    return transactions(purchases.where(F.col("amount") > 0)).withColumn("purchase_date", coerce_date("date"))


def per_player(purchases: DataFrame) -> DataFrame:
    """One row per buying player: purchases, spend, first/last date and mean gap.

    The mean gap between consecutive purchase dates telescopes to
    (last - first) / (purchases - 1), so no per-player window (and no sort of
    the hot player's rows in one task) is needed.
    """
    agg = positive_purchases(purchases).groupBy(F.col("id").alias("player_id")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("spend"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    gap = F.when(
        F.col("purchases") > 1,
        F.datediff("last_purchase", "first_purchase").cast("double") / (F.col("purchases") - F.lit(1)),
    )
    return agg.withColumn("mean_gap_days", gap)


def purchase_gap_days(purchases: DataFrame) -> DataFrame:
    """Every positive purchase with the days since the same player's previous one.

    Purchases are ordered by date, time and transaction id; the first purchase
    of a player has a NULL gap, a second purchase on the same day a gap of 0.
    The hot player's history is split across tasks by the distributed lag.
    """
    rows = positive_purchases(purchases).select(
        "transaction_id", F.col("id").alias("player_id"), "purchase_date", "time", "amount"
    )
    return gap_days(rows, "player_id", "purchase_date", tiebreak=["time", "transaction_id"]).drop("time")


# ---------------------------------------------------------------- payers


def payer_share(players: DataFrame) -> DataFrame:
    """Players, paying players and their share (4 places)."""
    return players.agg(
        F.count(F.lit(1)).alias("total_players"), F.count_if(F.col("payer") == 1).alias("paying_players")
    ).withColumn("payer_share", round_half_up(ratio("paying_players", "total_players"), 4))


def payer_share_by_race(players: DataFrame) -> DataFrame:
    """Payer share per race, highest share first."""
    return (
        players.groupBy("race_id")
        .agg(F.count(F.lit(1)).alias("total_players"), F.count_if(F.col("payer") == 1).alias("paying_players"))
        .withColumn("payer_share", round_half_up(ratio("paying_players", "total_players"), 4))
        .orderBy(F.desc("payer_share"), "race_id")
    )


# ---------------------------------------------------------------- purchases


def purchase_amount_summary(purchases: DataFrame) -> DataFrame:
    """Count, total, min, max, mean, median and sample std of amounts, zeros included."""
    ensure_checkpoint_dir(purchases)
    # one narrow column, for the statistics and the median
    tx = transactions(purchases).select("amount").checkpoint(eager=True)
    stats = tx.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
    )
    med = quantile_columns(tx, "amount", {"median_amount": 0.5})
    return stats.select(
        "purchases",
        "total_amount",
        "min_amount",
        "max_amount",
        "mean_amount",
        med.select("median_amount").scalar().alias("median_amount"),
        "stddev_amount",
    )


def zero_purchase_share(purchases: DataFrame) -> DataFrame:
    """Transactions that cost nothing, over transactions with a known amount."""
    return (
        transactions(purchases)
        .agg(F.count_if(F.col("amount") == 0).alias("zero_purchases"), F.count("amount").alias("_priced"))
        .select("zero_purchases", ratio("zero_purchases", "_priced").alias("zero_share"))
    )


def payer_activity(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per payer flag: buyers, mean purchases and mean spend per buyer."""
    buyers = per_player(purchases).join(players.select(F.col("id").alias("player_id"), "payer"), "player_id")
    return buyers.groupBy("payer").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg("purchases").alias("mean_purchases"),
        F.avg("spend").alias("mean_spend"),
    )


def item_popularity(purchases: DataFrame) -> DataFrame:
    """Per item: positive sales, share of all transactions, share of all buyers.

    Transactions are reduced once to (item, player) counts - all and positive -
    which are checkpointed; the per-item figures, the transaction total and
    the player total are all summed from that smaller table, so the purchases
    are read and de-duplicated a single time.
    """
    ensure_checkpoint_dir(purchases)
    pairs = (
        transactions(purchases)
        .groupBy("item_code", "id")
        .agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("amount") > 0).alias("_positive"))
        .checkpoint(eager=True)
    )
    all_tx = pairs.select(F.sum("_all")).scalar()
    all_players = pairs.select(F.count_distinct("id")).scalar()
    per_item = (
        pairs.groupBy("item_code")
        .agg(
            F.sum("_positive").alias("sales"),
            F.count_if((F.col("_positive") > 0) & F.col("id").isNotNull()).alias("_buyers"),
        )
        .where(F.col("sales") > 0)
    )
    return per_item.select(
        "item_code",
        "sales",
        (F.col("sales") / all_tx).alias("sales_share"),
        (F.col("_buyers") / all_players).alias("buyer_share"),
    )


def race_activity(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per race with buyers: players, buyers, buyer and payer shares, spending per buyer."""
    buyers = per_player(purchases)
    joined = players.select(F.col("id").alias("player_id"), "race_id", "payer").join(buyers, "player_id", "left")
    is_buyer = F.col("purchases").isNotNull()
    agg = joined.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(is_buyer).alias("buyers"),
        F.count_if(is_buyer & (F.col("payer") == 1)).alias("_paying_buyers"),
        F.sum("purchases").alias("_purchases"),
        F.sum("spend").alias("_spend"),
    )
    return agg.where(F.col("buyers") > 0).select(
        "race_id",
        "players",
        "buyers",
        round_half_up(ratio("buyers", "players"), 4).alias("buyer_share"),
        round_half_up(ratio("_paying_buyers", "buyers"), 4).alias("payer_buyer_share"),
        round_half_up(ratio("_purchases", "buyers"), 2).alias("purchases_per_buyer"),
        round_half_up(ratio("_spend", "_purchases"), 2).alias("mean_amount"),
        round_half_up(ratio("_spend", "buyers"), 2).alias("spend_per_buyer"),
    )


def payer_conversion_by_class(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per (class, legendary skill): players, payers, buyers and the conversion shares.

    A buyer made at least one purchase with amount > 0. Purchases are reduced
    to distinct buying players (combined map-side, so a player with a large
    share of all purchases reaches the join as one row) before they meet the
    player table.
    """
    buyers = purchases.where(F.col("amount") > 0).select(F.col("id").alias("_buyer")).distinct()
    joined = players.select("id", "class_id", "ch_id", "payer").join(buyers, F.col("id") == F.col("_buyer"), "left")
    is_buyer = F.col("_buyer").isNotNull()
    agg = joined.groupBy("class_id", "ch_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("payer") == 1).alias("paying_players"),
        F.count_if(is_buyer).alias("buyers"),
        F.count_if(is_buyer & (F.col("payer") == 1)).alias("paying_buyers"),
    )
    return agg.select(
        "class_id",
        "ch_id",
        "players",
        "paying_players",
        round_half_up(ratio("paying_players", "players"), 4).alias("payer_share"),
        "buyers",
        round_half_up(ratio("buyers", "players"), 4).alias("buyer_share"),
        "paying_buyers",
        round_half_up(ratio("paying_buyers", "buyers"), 4).alias("payer_share_of_buyers"),
    )


def purchase_frequency_tiers(purchases: DataFrame, players: DataFrame, min_purchases: int = 25) -> DataFrame:
    """Frequent buyers in three equal tiers by mean days between purchases.

    Tier 1 ('high') has the shortest gaps. Tiers are cut with the distributed
    NTILE, so the buyers are never gathered into one task.
    """
    buyers = per_player(purchases).join(players.select(F.col("id").alias("player_id"), "payer"), "player_id")
    frequent = buyers.where(F.col("purchases") >= min_purchases)
    tiers = equal_count_tiers(
        frequent, [F.col("mean_gap_days").asc_nulls_last(), F.col("player_id").asc()], len(FREQUENCY_LABELS)
    )
    label = F.element_at(F.array(*[F.lit(x) for x in FREQUENCY_LABELS]), F.col("tier"))
    return (
        tiers.groupBy(label.alias("frequency"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("payer") == 1).alias("paying_buyers"),
            F.avg("purchases").alias("_mp"),
            F.avg("mean_gap_days").alias("_mg"),
        )
        .select(
            "frequency",
            "buyers",
            "paying_buyers",
            round_half_up(ratio("paying_buyers", "buyers"), 4).alias("payer_share"),
            round_half_up("_mp", 2).alias("mean_purchases"),
            round_half_up("_mg", 2).alias("mean_gap_days"),
        )
    )


def player_lifetime_summary(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """One row per buying player, unknown players included (payer NULL)."""
    summary = per_player(purchases)
    return summary.join(players.select(F.col("id").alias("player_id"), "payer"), "player_id", "left").select(
        "player_id", "first_purchase", "last_purchase", "purchases", "spend", "mean_gap_days", "payer"
    )


def monthly_revenue_by_race(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per (month, race): purchases, buyers, revenue and revenue of paying players.

    Purchases are reduced to (player, month) before the join with players.
    """
    monthly = (
        positive_purchases(purchases)
        .groupBy(F.col("id").alias("player_id"), F.trunc("purchase_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
    )
    joined = monthly.join(players.select(F.col("id").alias("player_id"), "race_id", "payer"), "player_id")
    return joined.groupBy("month", "race_id").agg(
        F.sum("purchases").alias("purchases"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("payer") == 1, F.col("revenue"))), F.lit(0.0)).alias("paying_revenue"),
    )


def location_monetisation(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per player location: players, payers, buyers, revenue and revenue per player and per buyer.

    Every registered player counts; purchases are reduced to one row per
    buying player before the join, so the hot players' rows never meet the
    player table. Purchases of players absent from the player table are left
    out, as there is no location to put them in.
    """
    buyers = per_player(purchases).select("player_id", "spend")
    joined = players.select(F.col("id").alias("player_id"), "loc_id", "payer").join(buyers, "player_id", "left")
    agg = joined.groupBy("loc_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("payer") == 1).alias("payers"),
        F.count("spend").alias("buyers"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("revenue"),
    )
    return agg.select(
        "loc_id",
        "players",
        "payers",
        round_half_up(ratio("payers", "players"), 4).alias("payer_share"),
        "buyers",
        "revenue",
        round_half_up(ratio("revenue", "players"), 2).alias("revenue_per_player"),
        round_half_up(ratio("revenue", "buyers"), 2).alias("revenue_per_buyer"),
    )


def seller_activity(purchases: DataFrame) -> DataFrame:
    """Per seller: positive purchases, buyers, revenue and share of all revenue.

    A NULL seller is a sale without a seller (about half of all rows) and is
    reported as its own group. One distinct count keeps the aggregation a
    plain two-level one: (seller, player) pairs are combined map-side first,
    so the seller-less group and the hot players spread over tasks. The
    per-seller rows are checkpointed once, so the total revenue (one row,
    attached by a broadcast) is summed from them instead of a second pass
    over the purchases.
    """
    ensure_checkpoint_dir(purchases)
    per_seller = (
        positive_purchases(purchases)
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("id").alias("buyers"), F.sum("amount").alias("revenue"))
        .checkpoint(eager=True)
    )
    total = per_seller.agg(F.sum("revenue").alias("_all"))
    return join_null_safe(per_seller, F.broadcast(total), []).select(
        "seller_id", "purchases", "buyers", "revenue", ratio("revenue", "_all").alias("revenue_share")
    )


# a well-formed 24-hour clock time, HH:MM:SS
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    """Per hour of the day: positive purchases, buyers, revenue, mean amount and share of purchases.

    The hour comes from the text time; a missing or malformed time forms a
    group with a NULL hour, so no purchase is lost. Purchases are counted per
    (hour, player) map-side before the distinct buyers are counted, so the
    hot players add one row per task and hour to the shuffle.
    """
    tx = positive_purchases(purchases)
    hour = F.when(F.col("time").rlike(CLOCK_TIME), F.substring("time", 1, 2).cast("int"))
    per_hour = tx.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("id").alias("buyers"),
        F.sum("amount").alias("revenue"),
    )
    # at most 25 rows (24 hours and the unknown one)
    everything = Window.partitionBy()
    return per_hour.select(
        "hour",
        "purchases",
        "buyers",
        "revenue",
        round_half_up(ratio("revenue", "purchases"), 2).alias("mean_amount"),
        round_half_up(F.col("purchases") / F.sum("purchases").over(everything), 4).alias("purchase_share"),
    )


def spend_tiers(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Buying players in ``n`` equal tiers by total spend (tier 1 spends most)."""
    spend = per_player(purchases).select("player_id", "spend")
    tiers = equal_count_tiers(spend, [F.col("spend").desc(), F.col("player_id").asc()], n)
    per_tier = tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("players"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
        F.sum("spend").alias("total_spend"),
    )
    # at most n rows: the share window is tiny
    return per_tier.withColumn("revenue_share", F.col("total_spend") / F.sum("total_spend").over(Window.partitionBy()))


def daily_buyers_approx(purchases: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Approximate distinct paying buyers per day (HyperLogLog++ sketches).

    Sketches merge map-side, so the cost per day is fixed however many rows or
    repeats it has. The default relative standard deviation (0.7%, 2^15
    registers) keeps nearly every day within 2% of the exact count.
    """
    return (
        purchases.where(F.col("amount") > 0)
        .groupBy(coerce_date("date").alias("purchase_date"))
        .agg(F.approx_count_distinct("id", rsd).cast("long").alias("buyers_estimate"))
        .where(F.col("purchase_date").isNotNull())
    )


# ---------------------------------------------------------------- profiling


def player_data_profile(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Type, rows, nulls and distinct values per column of both game tables."""
    return column_profile(players, "players").unionByName(column_profile(purchases, "purchases"))


def player_key_report(players: DataFrame) -> DataFrame:
    """Whether players.id is unique and non-null."""
    return key_check(players, "id", "players")


def build_data_profile(players: DataFrame, purchases: DataFrame, folder: str) -> DataFrame:
    """Publish the profile and whether the player id is a key; return the profile."""
    publish(player_key_report(players), f"{folder}/player_key")
    return publish(player_data_profile(players, purchases), f"{folder}/player_data_profile")


def player_code_values(players: DataFrame) -> DataFrame:
    return value_frequencies(players, PLAYER_CODE_COLUMNS, "players")


def incomplete_purchase_rows(purchases: DataFrame) -> DataFrame:
    return incomplete_rows(purchases)


def purchase_preview(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The first n purchase rows by transaction id, each with the table's row count."""
    total = purchases.select(F.count(F.lit(1))).scalar()
    return purchases.orderBy("transaction_id").limit(n).withColumn("total_rows", total)


# ---------------------------------------------------------------- ingest

PURCHASE_TABLE_COLUMNS = (
    "transaction_id", "player_id", "purchase_ts", "purchase_date", "item_code", "amount", "seller_id", "known_player",
)


def clean_purchase_columns(purchases: DataFrame) -> DataFrame:
    """Raw purchase rows in the clean layout: one real timestamp, the player id unchanged.

    A date or time that does not parse leaves ``purchase_ts`` (and the date)
    NULL; ``purchase_month`` is kept for partitioning.
    """
    text = F.concat_ws(" ", "date", "time")
    # read without a zone, so that no session zone can move a time in its daylight-saving gap
    ts = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), text.try_cast("timestamp_ntz"))
    return purchases.select(
        "transaction_id",
        F.col("id").alias("player_id"),
        ts.alias("purchase_ts"),
        F.to_date(ts).alias("purchase_date"),
        "item_code",
        "amount",
        "seller_id",
        F.trunc(F.to_date(ts), "month").alias("purchase_month"),
    )


def flag_known_players(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``known_player``: whether the purchase's player is in ``players``.

    A left join on the player id, which is unique in ``players``. Nothing is
    aggregated between the shuffle and the join, so adaptive execution can
    split the hot player's rows across tasks.
    """
    ids = players.select(F.col("id").alias("player_id"), F.lit(True).alias("_known"))
    return rows.join(ids, "player_id", "left").select(
        *[c for c in PURCHASE_TABLE_COLUMNS if c != "known_player"],
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_player"),
    )


def purchases_ingest(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """The clean purchase table: one row per transaction, late, zero and huge rows kept."""
    return flag_known_players(clean_purchase_columns(transactions(purchases)), players)


def ingest_report(purchases: DataFrame, table: DataFrame) -> DataFrame:
    """Rows read, repeated rows dropped and rows of unknown players, for the purchase table made from ``purchases``."""
    read = purchases.select(F.count(F.lit(1))).scalar()
    return table.agg(
        F.count(F.lit(1)).alias("rows_written"), F.count_if(~F.col("known_player")).alias("unknown_player_rows")
    ).select(read.alias("rows_read"), (read - F.col("rows_written")).alias("repeats_dropped"), "rows_written", "unknown_player_rows")


def build_purchases(purchases: DataFrame, players: DataFrame, folder: str) -> DataFrame:
    """Publish the purchase table by month, and the report; return the table.

    Readers take the newest finished version, so a rerun replaces the table at
    once and a failed run is never visible.
    """
    by_month = purchases_ingest(purchases, players).withColumn("purchase_month", F.trunc("purchase_date", "month"))
    table = publish(by_month, f"{folder}/purchases", ["purchase_month"]).drop("purchase_month")
    publish(ingest_report(purchases, table), f"{folder}/purchases_report")
    return table


# ---------------------------------------------------------------- jobs


def _read(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def payer_share_job(spark: SparkSession, base: str) -> DataFrame:
    return payer_share(*_read(spark, base, "players"))


def payer_share_by_race_job(spark: SparkSession, base: str) -> DataFrame:
    return payer_share_by_race(*_read(spark, base, "players"))


def purchase_amount_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return purchase_amount_summary(*_read(spark, base, "purchases"))


def zero_purchase_share_job(spark: SparkSession, base: str) -> DataFrame:
    return zero_purchase_share(*_read(spark, base, "purchases"))


def payer_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return payer_activity(*_read(spark, base, "purchases", "players"))


def item_popularity_job(spark: SparkSession, base: str) -> DataFrame:
    return item_popularity(*_read(spark, base, "purchases"))


def race_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return race_activity(*_read(spark, base, "purchases", "players"))


def payer_conversion_by_class_job(spark: SparkSession, base: str) -> DataFrame:
    return payer_conversion_by_class(*_read(spark, base, "purchases", "players"))


def purchase_frequency_tiers_job(spark: SparkSession, base: str) -> DataFrame:
    return purchase_frequency_tiers(*_read(spark, base, "purchases", "players"))


def player_lifetime_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return player_lifetime_summary(*_read(spark, base, "purchases", "players"))


def monthly_revenue_by_race_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_by_race(*_read(spark, base, "purchases", "players"))


def location_monetisation_job(spark: SparkSession, base: str) -> DataFrame:
    return location_monetisation(*_read(spark, base, "purchases", "players"))


def seller_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return seller_activity(*_read(spark, base, "purchases"))


def hourly_purchase_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_purchase_profile(*_read(spark, base, "purchases"))


def spend_tiers_job(spark: SparkSession, base: str) -> DataFrame:
    return spend_tiers(*_read(spark, base, "purchases"))


def daily_buyers_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_buyers_approx(*_read(spark, base, "purchases"))


def player_data_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return build_data_profile(*_read(spark, base, "players", "purchases"), tables_folder(spark))


def player_code_values_job(spark: SparkSession, base: str) -> DataFrame:
    return player_code_values(*_read(spark, base, "players"))


def incomplete_purchase_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return incomplete_purchase_rows(*_read(spark, base, "purchases"))


def purchase_preview_job(spark: SparkSession, base: str) -> DataFrame:
    return purchase_preview(*_read(spark, base, "purchases"))


def purchase_gap_days_job(spark: SparkSession, base: str) -> DataFrame:
    return purchase_gap_days(*_read(spark, base, "purchases"))


def purchases_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    return build_purchases(*_read(spark, base, "purchases", "players"), tables_folder(spark))


# ---------------------------------------------------------------- reference SQL

PAYER_SHARE_SQL = f"""
SELECT count(*) AS total_players,
       count(*) FILTER (WHERE payer = 1) AS paying_players,
       {half_up("count(*) FILTER (WHERE payer = 1) / count(*)", 4)} AS payer_share
FROM players
"""

PAYER_SHARE_BY_RACE_SQL = f"""
SELECT race_id, count(*) AS total_players,
       count(*) FILTER (WHERE payer = 1) AS paying_players,
       {half_up("count(*) FILTER (WHERE payer = 1) / count(*)", 4)} AS payer_share
FROM players GROUP BY race_id
"""

PURCHASE_AMOUNT_SUMMARY_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT count(*) AS purchases, sum(amount) AS total_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, avg(amount) AS mean_amount,
       quantile_cont(amount, 0.5) AS median_amount, stddev_samp(amount) AS stddev_amount
FROM tx
"""

ZERO_PURCHASE_SHARE_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT count(*) FILTER (WHERE amount = 0) AS zero_purchases,
       count(*) FILTER (WHERE amount = 0) / count(amount) AS zero_share
FROM tx
"""

PAYER_ACTIVITY_SQL = f"""
WITH {TRANSACTIONS_CTE},
b AS (SELECT id, count(*) AS n, sum(amount) AS s FROM tx WHERE amount > 0 GROUP BY id)
SELECT p.payer, count(*) AS buyers, avg(b.n) AS mean_purchases, avg(b.s) AS mean_spend
FROM b JOIN players p ON p.id = b.id GROUP BY p.payer
"""

ITEM_POPULARITY_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT item_code, count(*) AS sales,
       count(*) / (SELECT count(*) FROM tx) AS sales_share,
       count(DISTINCT id) / (SELECT count(DISTINCT id) FROM tx) AS buyer_share
FROM tx WHERE amount > 0 GROUP BY item_code
"""

RACE_ACTIVITY_SQL = f"""
WITH {TRANSACTIONS_CTE},
b AS (SELECT id, count(*) AS n, sum(amount) AS s FROM tx WHERE amount > 0 GROUP BY id),
j AS (SELECT p.race_id, p.payer, b.n, b.s FROM players p LEFT JOIN b ON b.id = p.id)
SELECT race_id, count(*) AS players, count(n) AS buyers,
       {half_up("count(n) / count(*)", 4)} AS buyer_share,
       {half_up("count(*) FILTER (WHERE n IS NOT NULL AND payer = 1) / count(n)", 4)} AS payer_buyer_share,
       {half_up("sum(n) / count(n)", 2)} AS purchases_per_buyer,
       {half_up("sum(s) / sum(n)", 2)} AS mean_amount,
       {half_up("sum(s) / count(n)", 2)} AS spend_per_buyer
FROM j GROUP BY race_id HAVING count(n) > 0
"""

PAYER_CONVERSION_BY_CLASS_SQL = f"""
WITH b AS (SELECT DISTINCT id FROM purchases WHERE amount > 0),
j AS (SELECT p.class_id, p.ch_id, p.payer, b.id AS buyer FROM players p LEFT JOIN b ON b.id = p.id)
SELECT class_id, ch_id, count(*) AS players,
       count(*) FILTER (WHERE payer = 1) AS paying_players,
       {half_up("count(*) FILTER (WHERE payer = 1) / count(*)", 4)} AS payer_share,
       count(buyer) AS buyers,
       {half_up("count(buyer) / count(*)", 4)} AS buyer_share,
       count(*) FILTER (WHERE buyer IS NOT NULL AND payer = 1) AS paying_buyers,
       {half_up("(count(*) FILTER (WHERE buyer IS NOT NULL AND payer = 1)) / nullif(count(buyer), 0)", 4)}
         AS payer_share_of_buyers
FROM j GROUP BY class_id, ch_id
"""

_GAPS_CTE = f"""{TRANSACTIONS_CTE},
pos AS (SELECT id, amount, CAST(date AS DATE) AS d FROM tx WHERE amount > 0),
g AS (SELECT id, amount, d, datediff('day', lag(d) OVER (PARTITION BY id ORDER BY d), d) AS gap FROM pos),
b AS (SELECT id, count(*) AS n, sum(amount) AS s, min(d) AS first_d, max(d) AS last_d,
             avg(gap) AS mean_gap FROM g GROUP BY id)"""

PURCHASE_FREQUENCY_TIERS_SQL = f"""
WITH {_GAPS_CTE},
f AS (SELECT b.*, p.payer FROM b JOIN players p ON p.id = b.id WHERE n >= 25),
t AS (SELECT *, ntile(3) OVER (ORDER BY mean_gap, id) AS tier FROM f)
SELECT CASE tier WHEN 1 THEN 'high' WHEN 2 THEN 'moderate' ELSE 'low' END AS frequency,
       count(*) AS buyers, count(*) FILTER (WHERE payer = 1) AS paying_buyers,
       {half_up("count(*) FILTER (WHERE payer = 1) / count(*)", 4)} AS payer_share,
       {half_up("avg(n)", 2)} AS mean_purchases,
       {half_up("avg(mean_gap)", 2)} AS mean_gap_days
FROM t GROUP BY tier
"""

PLAYER_LIFETIME_SUMMARY_SQL = f"""
WITH {_GAPS_CTE}
SELECT b.id AS player_id, first_d AS first_purchase, last_d AS last_purchase, n AS purchases,
       s AS spend, mean_gap AS mean_gap_days, p.payer
FROM b LEFT JOIN players p ON p.id = b.id
"""

MONTHLY_REVENUE_BY_RACE_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT CAST(date_trunc('month', CAST(tx.date AS DATE)) AS DATE) AS month, p.race_id,
       count(*) AS purchases, count(DISTINCT tx.id) AS buyers, sum(amount) AS revenue,
       coalesce(sum(amount) FILTER (WHERE p.payer = 1), 0) AS paying_revenue
FROM tx JOIN players p ON p.id = tx.id
WHERE amount > 0 GROUP BY 1, 2
"""

LOCATION_MONETISATION_SQL = f"""
WITH {TRANSACTIONS_CTE},
b AS (SELECT id, sum(amount) AS s FROM tx WHERE amount > 0 GROUP BY id),
j AS (SELECT p.loc_id, p.payer, b.s FROM players p LEFT JOIN b ON b.id = p.id)
SELECT loc_id, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       {half_up("count(*) FILTER (WHERE payer = 1) / count(*)", 4)} AS payer_share,
       count(s) AS buyers, coalesce(sum(s), 0) AS revenue,
       {half_up("coalesce(sum(s), 0) / count(*)", 2)} AS revenue_per_player,
       {half_up("coalesce(sum(s), 0) / nullif(count(s), 0)", 2)} AS revenue_per_buyer
FROM j GROUP BY loc_id
"""

SELLER_ACTIVITY_SQL = f"""
WITH {TRANSACTIONS_CTE},
s AS (SELECT seller_id, count(*) AS purchases, count(DISTINCT id) AS buyers, sum(amount) AS revenue
      FROM tx WHERE amount > 0 GROUP BY seller_id)
SELECT seller_id, purchases, buyers, revenue, revenue / nullif((SELECT sum(revenue) FROM s), 0) AS revenue_share
FROM s
"""

HOURLY_PURCHASE_PROFILE_SQL = f"""
WITH {TRANSACTIONS_CTE},
h AS (SELECT CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                  THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour, id, amount
      FROM tx WHERE amount > 0)
SELECT hour, count(*) AS purchases, count(DISTINCT id) AS buyers, sum(amount) AS revenue,
       {half_up("sum(amount) / count(*)", 2)} AS mean_amount,
       {half_up("count(*) / sum(count(*)) OVER ()", 4)} AS purchase_share
FROM h GROUP BY hour
"""

SPEND_TIERS_SQL = f"""
WITH {TRANSACTIONS_CTE},
b AS (SELECT id, sum(amount) AS spend FROM tx WHERE amount > 0 GROUP BY id),
t AS (SELECT *, ntile(10) OVER (ORDER BY spend DESC, id) AS tier FROM b)
SELECT CAST(tier AS INTEGER) AS tier, count(*) AS players, min(spend) AS min_spend, max(spend) AS max_spend,
       sum(spend) AS total_spend, sum(spend) / (SELECT sum(spend) FROM b) AS revenue_share
FROM t GROUP BY tier
"""

PLAYER_CODE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS players FROM players GROUP BY {c}"
    for c in PLAYER_CODE_COLUMNS
)

_PURCHASE_COLUMNS = ("transaction_id", "id", "date", "time", "item_code", "amount", "seller_id")
INCOMPLETE_PURCHASE_ROWS_SQL = (
    "SELECT count(*) AS incomplete_rows, "
    + ", ".join(f"count({c}) AS {c}" for c in _PURCHASE_COLUMNS)
    + " FROM purchases WHERE "
    + " OR ".join(f"{c} IS NULL" for c in _PURCHASE_COLUMNS)
)

PURCHASES_INGEST_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT transaction_id, id AS player_id, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS purchase_ts,
       CAST(try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date,
       item_code, amount, seller_id, id IN (SELECT id FROM players) AS known_player
FROM tx
"""

PURCHASE_GAP_DAYS_SQL = f"""
WITH {TRANSACTIONS_CTE},
pos AS (SELECT transaction_id, id AS player_id, CAST(date AS DATE) AS purchase_date, time, amount
        FROM tx WHERE amount > 0)
SELECT transaction_id, player_id, purchase_date, amount,
       CAST(datediff('day', lag(purchase_date) OVER (PARTITION BY player_id ORDER BY purchase_date, time, transaction_id),
                purchase_date) AS INTEGER) AS gap_days
FROM pos
"""

PURCHASE_PREVIEW_SQL = """
SELECT *, (SELECT count(*) FROM purchases) AS total_rows FROM purchases ORDER BY transaction_id LIMIT 10
"""

_SPARK_TYPE = (
    "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
    "WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END"
)

PLAYER_DATA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH ty AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = '{t}'),
  nn AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
  d AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values),
  r AS (SELECT count(*) AS rows FROM {t})
  SELECT '{t}' AS table_name, ty.column_name, {_SPARK_TYPE} AS data_type, r.rows, nn.non_null,
         r.rows - nn.non_null AS nulls, (r.rows - nn.non_null) / r.rows AS null_share, d.distinct_values
  FROM ty JOIN nn ON nn.column_name = ty.column_name JOIN d ON d.column_name = ty.column_name, r)"""
    for t in ("players", "purchases")
)
