"""Daily sales, stock and price histories derived from the poll feed.

The shop's cumulative sold counter and stock level are polled many times a
day.  A poll is one ``(product_id, seq)``; a repeated delivery of it is merged
into one row (a field missing in one copy is taken from another).  Polls of a
variant are ordered by ``(observed_at, seq)``.

Results that only need the *last* value of a day or of all time are plain
aggregations with ``max_by``: Spark aggregates each input partition before the
shuffle, so a variant that owns a large share of the feed costs no more than
any other.  Results that need *consecutive* polls (counter increases, stock
rises and falls) are computed on a chain split into hour buckets:

1. one shuffle places every poll of a ``(variant, day, hour)`` bucket together;
   repeated deliveries merge there and a window takes differences inside the
   bucket;
2. each bucket collapses to its first and last values and inside sums;
3. a window over the bucket rows of a variant's day (at most 24) adds the
   difference across each bucket boundary, and the day collapses likewise;
4. a window over the day rows of a variant adds the difference across midnight.

So no task ever holds more than one hour of one variant's polls, however
skewed the feed is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import as_date, ntz_literal

POLL_FIELDS = ("category", "name", "price", "original_price", "stock_quantity", "total_sold",
               "promotion", "description")
TEXT_FIELDS = ("category", "name", "promotion", "description")


def _order_key(payload: Column | None = None) -> Column:
    """Poll order; the payload breaks ties between copies of one poll deterministically."""
    parts = [F.col("observed_at"), F.col("seq")]
    if payload is not None:
        parts.append(payload)
    return F.struct(*parts)


def merge_repeated_polls(obs: DataFrame, keys: list) -> DataFrame:
    """One row per poll; for each field the largest non-null value of its copies."""
    return obs.groupBy(*keys, "product_id", "seq", "observed_at").agg(
        *[F.max(c).alias(c) for c in POLL_FIELDS], F.min("received_at").alias("received_at"))


def _last_values(fields: tuple[str, ...]) -> list[Column]:
    """Each field of the last poll; among copies of that poll, the largest non-null value."""
    return [F.max_by(F.col(c), _order_key(F.col(c))).alias(c) for c in fields]


def _order_number(obs: DataFrame) -> Column:
    """Poll order as one number, which a hash aggregate can keep; as a struct if ``seq`` is not a number."""
    if not isinstance(obs.schema["seq"].dataType, T.IntegralType):
        return _order_key()
    time = F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01"), F.col("observed_at"))
    # Times lie further apart than any two 64-bit values of seq.
    return time.cast("decimal(19,0)") * F.lit(Decimal(2 * 10**19)) + F.col("seq")


def latest_texts(obs: DataFrame, fields: tuple[str, ...] = TEXT_FIELDS) -> DataFrame:
    """Text ``fields`` of each variant's last poll, nulls included.

    Texts change far less often than polls come, so each version of them is
    first reduced to its last poll.  The texts are grouping keys there: a hash
    table then holds one row per version, where picking texts by ``max_by``
    would sort every poll of the task together with its texts.
    """
    versions = obs.groupBy("product_id", *fields).agg(F.max(_order_number(obs)).alias("last"))
    return versions.groupBy("product_id").agg(*[F.max_by(c, F.struct("last", c)).alias(c) for c in fields])


def latest_products(obs: DataFrame) -> DataFrame:
    """Current state of every variant: all fields of its last poll, nulls included."""
    numbers = obs.groupBy("product_id").agg(
        F.max(_order_key()).alias("k"), *_last_values(tuple(c for c in POLL_FIELDS if c not in TEXT_FIELDS)))
    texts = latest_texts(obs).withColumnRenamed("product_id", "text_id")
    return numbers.join(texts, F.col("product_id").eqNullSafe(F.col("text_id"))).select(
        "product_id", F.col("k.observed_at").alias("observed_at"), F.col("k.seq").alias("seq"), *POLL_FIELDS)


def last_of_day(obs: DataFrame, fields: tuple[str, ...], *more: Column) -> DataFrame:
    """``fields`` of each variant's last poll of each day, with ``more`` aggregates over all polls of the day."""
    return (obs.groupBy("product_id", F.to_date("observed_at").alias("date"))
            .agg(*_last_values(fields), *more))


def daily_prices(obs: DataFrame) -> DataFrame:
    """Price and original price of each variant's last poll of each day, changed or not."""
    return last_of_day(obs, ("price", "original_price"))


def daily_stock_snapshot(obs: DataFrame) -> DataFrame:
    """Stock level of each variant's last poll of each day."""
    return last_of_day(obs, ("stock_quantity",))


def current_stock(obs: DataFrame) -> DataFrame:
    """Stock level of each variant's last poll."""
    return obs.groupBy("product_id").agg(*_last_values(("stock_quantity",)))


def polls_by_bucket(obs: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Each poll once, with its ``date`` and time bucket ``hour``.

    One shuffle places the polls of a (variant, day, bucket) together, and one
    sort in poll order puts the copies of a poll side by side, where they merge
    as in :func:`merge_repeated_polls`.  Windows and groups over a bucket use
    the same sort, so a task holds its polls once.  Fields of a poll that
    ``obs`` lacks are left out.
    """
    if not 1 <= bucket_minutes <= 1440:
        raise ValueError("bucket_minutes must be between 1 and 1440")
    minute_of_day = F.hour("observed_at") * 60 + F.minute("observed_at")
    keyed = (obs.withColumn("date", F.to_date("observed_at"))
             .withColumn("hour", F.floor(minute_of_day / bucket_minutes).cast("int")))
    inside = Window.partitionBy("product_id", "date", "hour").orderBy("observed_at", "seq")
    copies = inside.rangeBetween(Window.currentRow, Window.currentRow)
    is_copy = ((F.row_number().over(inside) > 1) & F.lag("observed_at").over(inside).eqNullSafe(F.col("observed_at"))
               & F.lag("seq").over(inside).eqNullSafe(F.col("seq")))
    return (keyed.repartition("product_id", "date", "hour")
            .select("date", "hour", "product_id", "seq", "observed_at",
                    *[F.max(c).over(copies).alias(c) for c in POLL_FIELDS if c in obs.columns],
                    F.min("received_at").over(copies).alias("received_at"),
                    is_copy.alias("is_copy"))
            .filter(~F.col("is_copy")).drop("is_copy"))


def _bucketed_chain(obs: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per (variant, day, time bucket): first / last counter and level, and the sums inside the bucket.

    Buckets are ``bucket_minutes`` wide (an hour by default); a narrower
    bucket splits an extremely hot variant over more tasks.
    """
    buckets = ["product_id", "date", "hour"]
    polls = polls_by_bucket(obs, bucket_minutes)
    inside = Window.partitionBy(*buckets).orderBy("observed_at", "seq")
    counter_step = F.col("total_sold") - F.lag("total_sold").over(inside)
    stock_step = F.col("stock_quantity") - F.lag("stock_quantity").over(inside)
    stepped = polls.select(*buckets, "observed_at", "seq", "total_sold", "stock_quantity", "price",
                           "original_price",
                           F.greatest(counter_step, F.lit(0)).alias("sold_step"),
                           F.greatest(stock_step, F.lit(0)).alias("rise"),
                           F.greatest(-stock_step, F.lit(0)).alias("fall"),
                           (F.to_date("received_at") > F.col("date")).alias("late"))
    order = _order_key()
    return stepped.groupBy(*buckets).agg(
        F.min_by("total_sold", order).alias("first_counter"),
        F.max_by("total_sold", order).alias("last_counter"),
        F.min_by("stock_quantity", order).alias("first_stock"),
        F.max_by("stock_quantity", order).alias("last_stock"),
        F.max_by(F.struct("price", "original_price"), order).alias("last_price"),
        F.coalesce(F.sum("sold_step"), F.lit(0)).alias("sold_inside"),
        F.coalesce(F.sum("rise"), F.lit(0)).alias("rise_inside"),
        F.coalesce(F.sum("fall"), F.lit(0)).alias("fall_inside"),
        F.count_if("late").alias("late_inside"))


def daily_history(obs: DataFrame, carry_overnight: bool = False, baseline: DataFrame | None = None,
                  bucket_minutes: int = 60, count_late: bool = False) -> DataFrame:
    """Per variant and polled day: sales from the counter, stock movements and last price.

    ``sold_in_date`` sums ``max(0, counter - previous counter)`` where the
    previous poll may lie on an earlier day; a variant's first poll counts 0
    and a fall becomes the new baseline.  Stock rises and falls count between
    polls of the same day only, unless ``carry_overnight`` also counts the
    change since the previous polled day.

    ``baseline`` (``product_id``, ``prev_counter``) supplies the counter of
    each variant's last poll before ``obs`` starts, for recomputing a suffix
    of the history incrementally.  ``bucket_minutes`` sets the width of the
    time buckets the ordered work is split into.  ``count_late`` adds
    ``late_polls``, the day's polls that were received on a later date.
    """
    late = ["late_polls"] if count_late else []

    def step(first: str, last: str, within: WindowSpec) -> Column:
        return F.col(first) - F.lag(last).over(within)

    def rise(change: Column) -> Column:
        return F.coalesce(F.greatest(change, F.lit(0)), F.lit(0))

    by_day = Window.partitionBy("product_id", "date").orderBy("hour")
    buckets = _bucketed_chain(obs, bucket_minutes).select(
        "*", step("first_counter", "last_counter", by_day).alias("counter_step"),
        step("first_stock", "last_stock", by_day).alias("stock_step"))
    day = buckets.groupBy("product_id", "date").agg(
        F.min_by("first_counter", "hour").alias("first_counter"),
        F.max_by("last_counter", "hour").alias("total_sold"),
        F.sum(F.col("sold_inside") + rise(F.col("counter_step"))).alias("sold_in_date"),
        F.min_by("first_stock", "hour").alias("first_stock"),
        F.max_by("last_stock", "hour").alias("stock_quantity"),
        F.sum(F.col("rise_inside") + rise(F.col("stock_step"))).alias("stock_increased"),
        F.sum(F.col("fall_inside") + rise(-F.col("stock_step"))).alias("stock_decreased"),
        F.max_by("last_price", "hour").alias("p"),
        F.sum("late_inside").alias("late_polls"))
    by_variant = Window.partitionBy("product_id").orderBy("date")
    before = F.lag("total_sold").over(by_variant)
    if baseline is not None:
        day = day.join(baseline.select("product_id", "prev_counter"), "product_id", "left")
        before = F.coalesce(before, F.col("prev_counter"))
    overnight = step("first_stock", "stock_quantity", by_variant) if carry_overnight else F.lit(0)
    day = day.select("*", (F.col("first_counter") - before).alias("counter_step"), overnight.alias("stock_step")).select(
        "product_id", "date", "total_sold", (F.col("sold_in_date") + rise(F.col("counter_step"))).alias("sold_in_date"),
        "stock_quantity", (F.col("stock_increased") + rise(F.col("stock_step"))).alias("stock_increased"),
        (F.col("stock_decreased") + rise(-F.col("stock_step"))).alias("stock_decreased"), "p", *late)
    return day.select("product_id", "date",
                      F.col("total_sold").cast("bigint").alias("total_sold"),
                      F.col("sold_in_date").cast("bigint").alias("sold_in_date"),
                      F.col("stock_quantity").cast("bigint").alias("stock_quantity"),
                      F.col("stock_increased").cast("bigint").alias("stock_increased"),
                      F.col("stock_decreased").cast("bigint").alias("stock_decreased"),
                      F.col("p.price").alias("price"), F.col("p.original_price").alias("original_price"), *late)


def daily_sales(obs: DataFrame) -> DataFrame:
    return daily_history(obs).select("product_id", "date", "total_sold", "sold_in_date")


def daily_stock_movements(obs: DataFrame, carry_overnight: bool = False) -> DataFrame:
    return daily_history(obs, carry_overnight).select(
        "product_id", "date", "stock_quantity", "stock_increased", "stock_decreased")


def product_documents(obs: DataFrame) -> DataFrame:
    """One nested document per variant: latest values plus date-ordered daily histories.

    The arrays hold one entry per polled day, so their size is bounded by
    the number of days, not by the number of polls.  The latest numbers are
    those of the last day.
    """
    days = daily_history(obs)
    arrays = days.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "total_sold", "sold_in_date"))).alias("sales_history"),
        F.sort_array(F.collect_list(F.struct("date", "stock_quantity", "stock_increased",
                                             "stock_decreased"))).alias("stock_history"),
        F.sort_array(F.collect_list(F.struct("date", "price", "original_price"))).alias("price_history"))
    sales, stock, price = (F.element_at(f"{h}_history", -1) for h in ("sales", "stock", "price"))
    return latest_texts(obs).join(arrays, "product_id").select(
        "product_id", "category", "name", price["price"].alias("price"), price["original_price"].alias("original_price"),
        stock["stock_quantity"].alias("stock_quantity"), sales["total_sold"].alias("total_sold"),
        "promotion", "description", sales["date"].alias("date"), "sales_history", "stock_history", "price_history")


def backfill_dates(obs: DataFrame, start, end) -> DataFrame:
    """The present catalogue (each variant's last poll) stamped on every date of ``start..end``.

    The dates are generated per variant row, so the output grows with
    variants × days and no side is broadcast or cross-joined.
    """
    start, end = as_date(start), as_date(end)
    latest = obs.groupBy("product_id").agg(*_last_values(("price", "original_price", "stock_quantity")))
    if start > end:
        return latest.limit(0).select("product_id", F.lit(None).cast("date").alias("date"), "price",
                                      "original_price", "stock_quantity")
    return latest.select("product_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"),
                         "price", "original_price", "stock_quantity")


def price_changes(obs: DataFrame) -> DataFrame:
    """Days on which a variant's closing price or original price differs from its previous polled day.

    Built on the daily prices, so the window over a variant holds one row per
    polled day, however often it was polled.
    """
    days = daily_prices(obs)
    w = Window.partitionBy("product_id").orderBy("date")
    prev = days.select("*", F.lag("date").over(w).alias("previous_date"),
                       F.lag("price").over(w).alias("previous_price"),
                       F.lag("original_price").over(w).alias("previous_original_price"))
    changed = prev.filter(F.col("previous_date").isNotNull() & (
        ~F.col("price").eqNullSafe(F.col("previous_price"))
        | ~F.col("original_price").eqNullSafe(F.col("previous_original_price"))))
    pct = F.when(F.col("previous_price") != 0,
                 (F.col("price") - F.col("previous_price")) * 100.0 / F.col("previous_price"))
    return changed.select("product_id", "date", "previous_date", "previous_price", "price",
                          "previous_original_price", "original_price", pct.alias("price_change_pct"))


def poll_price_changes(obs: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Every poll whose price or original price differs from the variant's previous poll.

    Uses the same time buckets as the daily histories: changes inside a
    bucket come from a window over that bucket's polls, changes at a bucket's
    first poll from the bucket summaries (first poll against the previous
    bucket's last), so neither step holds more than one bucket of polls or
    joins polls back to summaries.
    """
    buckets = ["product_id", "date", "hour"]
    polls = polls_by_bucket(obs, bucket_minutes)
    inside = Window.partitionBy(*buckets).orderBy("observed_at", "seq")
    columns = ["product_id", "observed_at", "seq", "previous_price", "price",
               "previous_original_price", "original_price"]

    def changed() -> Column:
        return (~F.col("price").eqNullSafe(F.col("previous_price"))
                | ~F.col("original_price").eqNullSafe(F.col("previous_original_price")))

    within = (polls.select("*", F.lag("seq").over(inside).alias("previous_seq"),
                           F.lag("price").over(inside).alias("previous_price"),
                           F.lag("original_price").over(inside).alias("previous_original_price"))
              .filter(F.col("previous_seq").isNotNull() & changed()).select(*columns))
    poll = F.struct("observed_at", "seq", "price", "original_price")
    summary = polls.groupBy(*buckets).agg(F.min_by(poll, _order_key()).alias("first"),
                                          F.max_by(poll, _order_key()).alias("last"))
    previous = F.lag("last").over(Window.partitionBy("product_id").orderBy("date", "hour"))
    edges = (summary.select("product_id", "first", previous.alias("prev"))
             .filter(F.col("prev").isNotNull())
             .select("product_id", F.col("first.observed_at").alias("observed_at"), F.col("first.seq").alias("seq"),
                     F.col("prev.price").alias("previous_price"), F.col("first.price").alias("price"),
                     F.col("prev.original_price").alias("previous_original_price"),
                     F.col("first.original_price").alias("original_price"))
             .filter(changed()))
    return within.unionByName(edges)


def poll_steps(obs: DataFrame, fields: tuple[str, ...], bucket_minutes: int = 60) -> DataFrame:
    """Every poll of a variant as ``poll`` beside the one before it as ``before``; the first has none.

    Both are structs of ``observed_at``, ``seq`` and ``fields``.  Neighbours
    inside a time bucket come from a window over that bucket's polls, those
    across buckets from the bucket summaries, as in the daily histories.
    """
    buckets = ["product_id", "date", "hour"]
    polls = polls_by_bucket(obs, bucket_minutes).select(*buckets, F.struct("observed_at", "seq", *fields).alias("poll"))
    inside = Window.partitionBy(*buckets).orderBy("poll.observed_at", "poll.seq")
    within = (polls.select("product_id", F.lag("poll").over(inside).alias("before"), "poll")
              .filter(F.col("before").isNotNull()))
    order = F.struct("poll.observed_at", "poll.seq")
    summary = polls.groupBy(*buckets).agg(F.min_by("poll", order).alias("poll"), F.max_by("poll", order).alias("last"))
    previous = F.lag("last").over(Window.partitionBy("product_id").orderBy("date", "hour"))
    return within.unionByName(summary.select("product_id", previous.alias("before"), "poll"))
