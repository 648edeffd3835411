"""Tables maintained incrementally by merging batches of new, late-arriving and duplicate rows.

A merge reads only the dates affected by its batch and writes only the changed rows, in one write
per table. The rows to recompute are derived from the batch and the table that is written last, never
from the changes made by an earlier step. If a merge fails between two writes, retrying the batch
therefore completes it. Merges are idempotent, and the result does not depend on batch order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions.series import date_ordered_window
from tickertone.operators.bars import DOWNLOAD_ORDER, is_valid_bar, get_valid_downloads
from tickertone.operators.features import build_features
from tickertone.operators.indicators import with_ema
from tickertone.operators.relational import (
    collect_distinct_dates,
    filter_by_watchlist,
    get_latest_records,
    repartition_by_ticker,
)
from tickertone.operators.scoring import SentimentScorer
from tickertone.operators.stories import (
    aggregate_daily_sentiment,
    deduplicate_stories,
    select_first_copies,
    is_valid_story,
    news_date,
    with_same_day_sentiment,
)
from tickertone.schemas import (
    BAR_KEY,
    FEATURES,
    LANDED_SCHEMAS,
    NEWS_DAY_KEY,
    STORY_KEY,
)
from tickertone.session import run_in_parallel, materialize
from tickertone.sources.tables import VersionedTable

BARS_SCHEMA = (
    "ticker string, trade_date date, open_price double, high_price double, low_price double,"
    " close_price double, adj_close double, volume bigint, bar_id bigint, fetched_at timestamp"
)
DATED_STORY_SCHEMA = (
    "news_date date, ticker string, published_at timestamp, headline string"
)
STORY_COPIES_SCHEMA = f"{DATED_STORY_SCHEMA}, item_id bigint, provider string"
STORIES_SCHEMA = f"{STORY_COPIES_SCHEMA}, n_copies bigint, sentiment double"
DATED_STORY_KEY = ("news_date", *STORY_KEY)
FEATURE_FIELDS = ", ".join(
    f"{name} {'bigint' if name == 'volume' else 'double'}" for name in FEATURES
)

# All EMA spans in use, and the number of bars in the longest rolling window (RSI).
EMA_SPANS = (3, 5, 10, 12, 26)
WARM_UP_BARS = 15


def upsert_latest(
    table: VersionedTable, df: DataFrame, order_cols: Sequence[str]
) -> None:
    """Upsert the latest row per key by ``order_cols``, unless the stored row is at least as recent."""
    dates = collect_distinct_dates(df)
    stored_order = table.read_days(dates).select(
        *table.key, F.struct(*order_cols).alias("stored")
    )
    joined_df = get_latest_records(df, table.key, order_cols).join(
        stored_order, list(table.key), "left"
    )
    table.within(dates).upsert(
        joined_df.filter(F.isnull("stored") | (F.struct(*order_cols) > F.col("stored")))
    )


def upsert_totals(
    table: VersionedTable, df: DataFrame, batch_no: int, *agg_exprs: Column
) -> None:
    """Merge a numbered batch into the stored totals for its keys, using ``agg_exprs`` such as sums.

    Each stored row records its last ``batch_no``, so retrying a batch after a failure does not double-count.
    """
    batch_df = materialize(df.groupBy(*table.key).agg(*agg_exprs), "batch_totals")
    stored_df = table.read_days(collect_distinct_dates(batch_df, table.dated_by)).join(
        batch_df, list(table.key), "left_semi"
    )
    merged_df = (
        batch_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(*agg_exprs, F.max("batch_no").alias("batch_no"))
    )
    table.upsert(
        merged_df.filter(~F.col("batch_no").eqNullSafe(batch_no)).withColumn(
            "batch_no", F.lit(batch_no)
        )
    )


def get_min_date(df: DataFrame, date_col: str = "trade_date") -> date:
    """Return the earliest date in ``date_col``, or ``date.max`` if there is none."""
    return df.agg(F.min(date_col)).first()[0] or date.max


class BarStore:
    """Stores the latest valid download of each bar and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.bars = VersionedTable(
            spark, f"{base_dir}/bars", BAR_KEY, BARS_SCHEMA, "trade_date"
        )
        self.quarantine = VersionedTable(
            spark, f"{base_dir}/refused_bars", ["bar_id"], LANDED_SCHEMAS["price_bars"]
        )

    def merge(self, price_bars: DataFrame) -> None:
        """Upsert new and restated bars, and quarantine invalid rows."""
        invalid_bars = price_bars.filter(~is_valid_bar()).distinct()
        run_in_parallel(
            self.spark,
            [
                lambda: self.quarantine.upsert(invalid_bars),
                lambda: upsert_latest(
                    self.bars, get_valid_downloads(price_bars), DOWNLOAD_ORDER
                ),
            ],
        )


class SeriesStore(BarStore):
    """Stores bars and the state needed to update their indicators without scanning the full history.

    The state is each bar's EMAs for the given ``spans`` and each ticker's monthly bar counts.
    The counts determine how far back to read for the rolling windows, even if the series has gaps.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, spans: Sequence[int] = EMA_SPANS
    ) -> None:
        super().__init__(spark, base_dir)
        self.spans = spans
        ema_schema = ", ".join(
            [
                "ticker string, trade_date date",
                *(f"ema_{span} double" for span in spans),
            ]
        )
        calendar_schema = "ticker string, first_day date, n_bars bigint"
        self.averages = VersionedTable(
            spark, f"{base_dir}/averages", BAR_KEY, ema_schema, "trade_date"
        )
        self.calendar = VersionedTable(
            spark, f"{base_dir}/calendar", ["ticker", "first_day"], calendar_schema
        )

    def advance(self, changed_keys: DataFrame) -> DataFrame:
        """Update the EMAs and monthly counts after a merge, and return the bars needed to recompute the rest.

        ``changed_keys`` holds the tickers and trade dates that changed. The result contains each of those
        tickers' bars from its earliest change onward, flagged as ``affected``, plus at least ``WARM_UP_BARS``
        preceding bars where available. The warm-up bars carry their stored EMAs in ``known_ema_<span>``.
        """
        changed_tickers = changed_keys.groupBy("ticker").agg(
            F.min("trade_date").alias("since")
        )
        read_bounds = materialize(self._with_start(changed_tickers), "reach")
        start = get_min_date(read_bounds, "start")

        def read_with_warm_up(table: VersionedTable) -> DataFrame:
            df = (
                filter_by_watchlist(table.read_since(start), read_bounds)
                .join(read_bounds, "ticker")
                .filter("trade_date >= start")
            )
            return df.withColumn(
                "affected", F.col("trade_date") >= F.col("since")
            ).drop("start", "since")

        stored_emas = read_with_warm_up(self.averages).filter("not affected")
        stored_emas = stored_emas.select(
            *BAR_KEY,
            *(F.col(f"ema_{span}").alias(f"known_ema_{span}") for span in self.spans),
        )
        bars = materialize(
            read_with_warm_up(self.bars)
            .drop(*DOWNLOAD_ORDER)
            .join(stored_emas, list(BAR_KEY), "left"),
            "bars",
        )
        updated_emas = with_ema(
            repartition_by_ticker(bars, bars.count()), self.spans
        ).filter("affected")
        bars_by_month = bars.groupBy(
            "ticker", F.trunc("trade_date", "month").alias("first_day")
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self.averages.within(collect_distinct_dates(bars)).upsert(
                    updated_emas
                ),
                lambda: self.calendar.upsert(
                    bars_by_month.agg(F.count("*").alias("n_bars"))
                ),
            ],
        )
        return bars

    def _with_start(self, changed_tickers: DataFrame) -> DataFrame:
        """Add ``start``: the latest month start that gives each ticker enough warm-up bars before ``since``."""
        change_month = F.trunc("since", "month")
        prior_months = (
            self.calendar.read()
            .join(changed_tickers, "ticker")
            .filter(F.col("first_day") < change_month)
        )
        n_bars_between = F.sum("n_bars").over(
            Window.partitionBy("ticker").orderBy(F.desc("first_day"))
        ) - F.col("n_bars")
        warm_up_months = prior_months.withColumn("in_between", n_bars_between).filter(
            F.col("in_between") < WARM_UP_BARS
        )
        start_dates = warm_up_months.groupBy("ticker").agg(
            F.min("first_day").alias("start")
        )
        return changed_tickers.join(start_dates, "ticker", "left").withColumn(
            "start", F.coalesce("start", change_month)
        )


class StoryStore:
    """Stores deduplicated, scored stories and their source copies, and quarantines invalid rows."""

    def __init__(
        self, spark: SparkSession, base_dir: str, scorer: SentimentScorer
    ) -> None:
        self.spark = spark
        self.scorer = scorer
        self.copies = VersionedTable(
            spark, f"{base_dir}/copies", ["item_id"], STORY_COPIES_SCHEMA, "news_date"
        )
        self.stories = VersionedTable(
            spark, f"{base_dir}/stories", DATED_STORY_KEY, STORIES_SCHEMA, "news_date"
        )
        self.quarantine = VersionedTable(
            spark,
            f"{base_dir}/refused_headlines",
            ["item_id"],
            LANDED_SCHEMAS["headlines"],
        )

    def merge(self, headlines: DataFrame) -> None:
        """Upsert stories and quarantine invalid rows."""
        invalid_headlines = headlines.filter(~is_valid_story()).distinct()
        copies = headlines.filter(is_valid_story()).select(
            news_date(), *STORY_KEY, "item_id", "provider"
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self.quarantine.upsert(invalid_headlines),
                lambda: self._merge_copies(copies),
            ],
        )

    def _merge_copies(self, copies: DataFrame) -> None:
        """Upsert only the stories with new copies. Copies are written last, so a retry still sees them as new."""
        dates = collect_distinct_dates(copies, "news_date")
        stored_copies = self.copies.read_days(dates)
        new_copies = materialize(
            copies.join(stored_copies, "item_id", "left_anti").distinct(),
            "fresh_copies",
        )
        all_copies = new_copies.withColumn("is_fresh", F.lit(True)).unionByName(
            stored_copies, allowMissingColumns=True
        )
        changed_stories = select_first_copies(
            all_copies, ["item_id"], F.bool_or("is_fresh").alias("changed")
        ).filter("changed")
        self.stories.within(dates).upsert(
            self.scorer.score(changed_stories).select("*", news_date())
        )
        self.copies.within(dates).append(new_copies)


class FeatureStore:
    """Stores the feature table and the bars, stories and daily sentiment it is computed from.

    ``is_new`` flags rows added after the initial build.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, scorer: SentimentScorer
    ) -> None:
        story_schema = f"{DATED_STORY_SCHEMA}, sentiment double"
        sentiment_schema = "ticker string, news_date date, sentiment_avg double"
        feature_schema = f"ticker string, trade_date date, {FEATURE_FIELDS}, target int, is_new boolean"
        self.spark = spark
        self.scorer = scorer
        self.series = SeriesStore(spark, base_dir)
        self.stories = VersionedTable(
            spark, f"{base_dir}/stories", DATED_STORY_KEY, story_schema, "news_date"
        )
        self.moods = VersionedTable(
            spark,
            f"{base_dir}/daily_moods",
            NEWS_DAY_KEY,
            sentiment_schema,
            "news_date",
        )
        self.features = VersionedTable(
            spark, f"{base_dir}/features", BAR_KEY, feature_schema, "trade_date"
        )

    def merge(self, price_bars: DataFrame, headlines: DataFrame) -> None:
        """Merge new prices and news. The first call builds the table; later calls update it incrementally."""
        downloads = get_valid_downloads(price_bars)
        run_in_parallel(
            self.spark,
            [
                lambda: upsert_latest(self.series.bars, downloads, DOWNLOAD_ORDER),
                lambda: self._merge_news(headlines),
            ],
        )
        news_keys = headlines.filter(is_valid_story()).select("ticker", news_date())
        bars = self.series.advance(downloads.select(*BAR_KEY).union(news_keys))
        dates = collect_distinct_dates(bars)
        start = min(dates, default=date.max)
        table = self.features.within(dates)
        daily_sentiment = filter_by_watchlist(
            self.moods.read_since(start), bars.select("ticker").distinct()
        )
        features = build_features(
            repartition_by_ticker(
                with_same_day_sentiment(bars, daily_sentiment), bars.count()
            )
        )
        if self.features.exists():
            table.upsert(self._corrections(features, self.features.read_since(start)))
        else:
            table.replace(features.withColumn("is_new", F.lit(False)))

    def _merge_news(self, headlines: DataFrame) -> None:
        affected_keys = headlines.filter(is_valid_story()).select("ticker", news_date())
        dates = collect_distinct_dates(affected_keys, "news_date")
        stored_stories = self.stories.read_days(dates)
        new_stories = deduplicate_stories(headlines).join(
            stored_stories, list(STORY_KEY), "left_anti"
        )
        self.stories.within(dates).append(
            self.scorer.score(new_stories).select("*", news_date())
        )

        daily_sentiment = aggregate_daily_sentiment(self.stories.read_days(dates))
        self.moods.within(dates).upsert(
            daily_sentiment.join(
                affected_keys.distinct(), list(NEWS_DAY_KEY), "left_semi"
            )
        )

    def _corrections(
        self, features: DataFrame, stored_features: DataFrame
    ) -> DataFrame:
        """Return new or changed rows. The bar before an affected one is also checked, as its target may change.

        Stored values are hashed before the join so that only their hashes are shuffled.
        """
        row_hash = F.xxhash64(*FEATURES, "target")
        is_candidate = F.col("affected") | F.lead("affected", 1, False).over(
            date_ordered_window()
        )
        candidates = (
            features.withColumn("suspect", is_candidate)
            .filter("suspect")
            .join(
                stored_features.select(*BAR_KEY, row_hash.alias("stored"), "is_new"),
                list(BAR_KEY),
                "left",
            )
        )
        return candidates.filter(~row_hash.eqNullSafe(F.col("stored"))).fillna(
            True, subset=["is_new"]
        )
