"""Operators on fetched feed responses (one row per HTTP response, body as text).

A body is parsed once into an array of field maps (see ``functions.json_values``).  The
per-response measures below use higher-order array functions on that array, so they need no
explode and no shuffle; only the operators that emit one row per sale explode it.

Response selection (latest response per batch) runs on the response metadata alone; the
bodies of the chosen responses are then selected with a semi join against the chosen ids,
which adaptive execution broadcasts when their measured size allows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.contract import DEFAULT_CONTRACT, FeedContract, violations
from ledgerlake.functions.json_values import (
    FIELD_KINDS,
    canonical_element,
    elements_well_typed,
    field_value,
    has_kind,
    is_json_null,
    parse_elements,
    typed_field,
    typed_sale,
)
from ledgerlake.functions.status import kept_status
from ledgerlake.schemas import SALE_FIELDS

BATCH_KEY = ["feed_id", "requested_for"]

# Largest list of response ids sent to every executor (8 bytes each).
MAX_BROADCAST_IDS = 5_000_000


def spread_for_parsing(payloads: DataFrame) -> DataFrame:
    """Spread responses over the cluster before their bodies are parsed.

    Parsing a body of up to a megabyte is the heaviest per-row work in these jobs, and a parsed one
    takes many times the room that it has in a compressed file.  So a task parses a share of the
    responses, dealt by ``payload_id``, and not all that a split of a file holds.  Adaptive execution
    sizes the shares.  The files are known from planning: looking at them starts no job, whatever
    ``payloads`` was joined with.  Rows that come from no file stay where they are.
    """
    return payloads.repartition("payload_id") if payloads.inputFiles() else payloads


def with_elements(payloads: DataFrame, name: str = "elements") -> DataFrame:
    """Append the parsed body: an array of field maps, null unless a JSON array of objects."""
    # Naming the partition ties the parser to the spread rows.  Spark would else move conditions on
    # the array, parser included, to the few tasks that read the file, and parse once per condition.
    body = F.when(F.spark_partition_id() >= 0, F.col("body"))
    return spread_for_parsing(payloads).withColumn(name, parse_elements(body))


def failure_reason(status="http_status", body="body", elements="elements") -> F.Column:
    """Why a response cannot produce a batch, or null when it can.

    The first that applies: ``http_<status>`` for a status other than 200, ``empty`` for a
    null or blank body, ``malformed`` when the body is not a complete JSON array of objects,
    ``type_mismatch`` when an element holds a value of the wrong JSON type.
    """
    s, b, e = F.col(status), F.col(body), F.col(elements)
    return (
        F.when(s != 200, F.concat(F.lit("http_"), s.cast("string")))
        .when(b.isNull() | b.rlike(r"^\s*\z"), F.lit("empty"))
        .when(e.isNull(), F.lit("malformed"))
        .when(~elements_well_typed(e), F.lit("type_mismatch"))
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Append ``elements`` and ``reason`` (null for a usable response)."""
    return with_elements(payloads).withColumn("reason", failure_reason())


def fetch_failures(payloads: DataFrame) -> DataFrame:
    """The responses that could not produce a batch, with the reason."""
    return (
        classify_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("payload_id", "feed_id", "requested_for", "reason")
    )


def explode_sales(parsed: DataFrame, keep: tuple = (), elements: str | Column = "elements") -> DataFrame:
    """One typed sale row per element of ``elements``, after the ``keep`` columns.

    Missing fields and JSON nulls become null; extra fields are ignored.
    """
    exploded = parsed.select(*keep, F.explode(elements).alias("e"))
    return exploded.select(*keep, *typed_sale(F.col("e")))


def explode_payloads(payloads: DataFrame, keep: tuple = ("payload_id", "feed_id")) -> DataFrame:
    """Decode response bodies into sale rows, failing the job on any body that is not valid.

    Every body must be a JSON array of objects with well-typed values; a null, empty,
    truncated or mistyped body raises an error naming its ``payload_id``.  The check sits in
    the data path, so any action over the result fails.
    """
    parsed = with_elements(payloads)
    ok = elements_well_typed(F.col("elements"))
    message = F.concat(F.lit("payload "), F.coalesce(F.col("payload_id").cast("string"), F.lit("without an id")), F.lit(" is not a well-typed JSON array of objects"))
    # Not a column: Spark would filter on it before exploding it, and check every body three times.
    guarded = F.when(F.coalesce(ok, F.lit(False)), F.col("elements")).otherwise(
        F.raise_error(message).cast(parsed.schema["elements"].dataType)
    )
    return explode_sales(parsed, keep, guarded)


def latest_per_batch(meta: DataFrame, key: list = BATCH_KEY) -> DataFrame:
    """The latest response per batch by ``fetched_at`` (ties: larger ``payload_id``).

    Works on response metadata only; returns ``key`` plus ``payload_id``.
    """
    best = F.max(F.struct("fetched_at", "payload_id")).alias("best")
    return meta.groupBy(*key).agg(best).select(*key, F.col("best.payload_id").alias("payload_id"))


def select_responses(payloads: DataFrame, chosen: DataFrame) -> DataFrame:
    """The responses whose ``payload_id`` is in ``chosen``.

    The chosen ids (one per batch: bounded by feeds times days, and counted from metadata
    columns only) are broadcast when few enough, so response bodies are filtered where they
    are read rather than shuffled.
    """
    ids = chosen.select("payload_id")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return payloads.join(ids, "payload_id", "left_semi")


def select_equal(payloads: DataFrame, chosen: DataFrame) -> DataFrame:
    """The responses that equal a row of ``chosen`` in all its columns; nulls are equal.

    Like ``select_responses`` for responses known by other columns than their id.
    """
    wanted = chosen.toDF(*[f"wanted_{c}" for c in chosen.columns])
    if wanted.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    same = [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in chosen.columns]
    return payloads.join(wanted, same, "left_semi")


def decode_chosen(payloads: DataFrame, chosen: DataFrame, keep: tuple) -> tuple:
    """Decode the ``chosen`` responses (by payload id) into (sale rows, failures).

    A chosen response that is not usable contributes no rows and is reported in failures.
    Each of the two parses the bodies where they are read: parsed ones take many times the room.
    """
    classified = classify_payloads(select_responses(payloads, chosen))
    good = classified.where(F.col("reason").isNull())
    bad = classified.where(F.col("reason").isNotNull()).select("payload_id", "feed_id", "requested_for", "reason")
    return explode_sales(good, keep), bad


def element_contract_check(payloads: DataFrame, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """One row per element of every complete array: ``payload_id``, ``position``, ``violations``.

    Values are judged by their JSON type first: a missing field, a JSON null or a value of the
    wrong type breaks the field's rule, and so does a well-typed value outside the contract.
    One mistyped element is tagged alone instead of spoiling its whole response.
    """
    parsed = with_elements(payloads.where(F.col("http_status") == 200)).where(F.col("elements").isNotNull())
    exploded = parsed.select("payload_id", F.posexplode("elements").alias("position", "e"))
    e = F.col("e")
    values = []
    for f in SALE_FIELDS:
        v = field_value(e, f)
        right_type = ~is_json_null(v) & has_kind(v, FIELD_KINDS[f])
        values.append(F.when(right_type, typed_field(e, f)).alias(f))
    # Read before the rules, which name a value up to three times: Spark would read it for each.
    read = exploded.select("payload_id", F.col("position").cast("bigint").alias("position"), *values)
    return read.select("payload_id", "position", violations(contract).alias("violations"))


def schema_drift(payloads: DataFrame, expected: list = SALE_FIELDS) -> DataFrame:
    """Per response, the fields its elements add (``extra``) or leave out (``missing``).

    A field present with JSON null is not missing.  Counts are per (payload, field, kind).
    """
    parsed = with_elements(payloads.where(F.col("http_status") == 200)).where(F.col("elements").isNotNull())
    exp = F.array(*[F.lit(f) for f in expected])
    per_element = parsed.select("payload_id", F.explode("elements").alias("e")).select(
        "payload_id", F.map_keys("e").alias("keys")
    )
    tagged = per_element.select(
        "payload_id",
        F.inline(
            F.concat(
                F.transform(F.array_except("keys", exp), lambda f: F.struct(f.alias("field"), F.lit("extra").alias("kind"))),
                F.transform(F.array_except(exp, "keys"), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("kind"))),
            )
        ),
    )
    return tagged.groupBy("payload_id", "field", "kind").agg(F.count(F.lit(1)).alias("n_elements"))


def payload_summary(payloads: DataFrame) -> DataFrame:
    """Per usable response: elements, kept and cancelled sales, revenue and off-day sales.

    Computed in place on each response's array with higher-order functions: no explode.
    """
    classified = classify_payloads(payloads).where(F.col("reason").isNull())
    e = F.col("elements")

    def status_of(x):
        return typed_field(x, "status")

    kept = F.filter(e, lambda x: F.coalesce(kept_status(status_of(x)), F.lit(False)))
    cancelled_n = F.size(F.filter(e, lambda x: F.coalesce(F.lower(status_of(x)) == F.lit("cancelled"), F.lit(False))))
    revs = F.filter(
        F.transform(kept, lambda x: typed_field(x, "quantity").cast("double") * typed_field(x, "price")),
        lambda r: r.isNotNull(),
    )
    revenue = F.when(F.size(revs) > 0, F.aggregate(revs, F.lit(0.0), lambda acc, r: acc + r))
    day_text = F.date_format("requested_for", "yyyy-MM-dd")
    off_day = F.size(F.filter(e, lambda x: F.coalesce(typed_field(x, "date") != day_text, F.lit(True))))
    return classified.select(
        "payload_id",
        "feed_id",
        "requested_for",
        F.size(e).cast("bigint").alias("n_elements"),
        F.size(kept).cast("bigint").alias("n_kept"),
        cancelled_n.cast("bigint").alias("n_cancelled"),
        revenue.alias("revenue"),
        off_day.cast("bigint").alias("n_off_day"),
    )


def refetch_consistency(payloads: DataFrame) -> DataFrame:
    """For batches with two or more usable fetches: element counts and whether they agree.

    Only bodies of batches with two or more successful fetches are parsed.
    Each response gets an order-free fingerprint of its multiset of elements (two 64-bit
    hashes of each canonical element, summed as decimals), computed in place on its array.
    Responses agree when their counts and fingerprints are equal.
    """
    successful = payloads.where(F.col("http_status") == 200)
    fetches = successful.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("n"))
    refetched = select_equal(successful, fetches.where(F.col("n") > 1).select(*BATCH_KEY))
    parsed = with_elements(refetched).where(F.col("elements").isNotNull())
    canon = F.transform("elements", canonical_element)

    def fp(seed: str):
        hashes = F.transform(canon, lambda c: F.xxhash64(F.lit(seed), c).cast("decimal(38,0)"))
        return F.aggregate(hashes, F.lit(0).cast("decimal(38,0)"), lambda a, h: a + h)

    per = parsed.select(
        *BATCH_KEY,
        F.size("elements").cast("bigint").alias("n"),
        fp("ledgerlake-a").alias("fp1"),
        fp("ledgerlake-b").alias("fp2"),
    )
    sig = F.struct("n", "fp1", "fp2")
    return (
        per.groupBy(*BATCH_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.min("n").alias("min_elements"),
            F.max("n").alias("max_elements"),
            (F.min(sig) == F.max(sig)).alias("identical"),
        )
        .where(F.col("n_fetches") >= 2)
    )
