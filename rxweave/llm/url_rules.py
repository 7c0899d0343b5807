"""Allow and block rules for URLs, applied as a sort-merge range join.

With its labels reversed, a host's key `com.example.` is a prefix of the keys of all its subdomains,
and strings with a common prefix form an interval in sort order. Addresses are therefore sorted
together with the endpoints of the rule intervals, and a sweep line tracks the rules open at each
address. The first sweep matches hosts, and the second matches paths within each matched host.
The second also propagates the verdicts, which avoids a join by rule and the skew that a popular
rule would cause. Nothing needs to be broadcast, so the rules table can be as large as the pages
table. Only Spark built-in functions are used.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    expr,
    getbit,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    shiftright,
    spark_partition_id,
    split,
    struct,
    translate,
    xxhash64,
)

from rxweave.llm.corpus import self_cleaning, text_or_empty, unused_name
from rxweave.runtime import iter_distinct_values, materialize, get_parallelism

VERDICTS = ("allow", "block")

_BUCKETS_PER_TASK = 4
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches the user info before the host, and a trailing dot and port after it.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    bare_hosts: bool = False,
    id_column: str = "page_id",
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule` and the `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule wins, then the longer host, then
    `block`. If no rule matches, the rule is null and the verdict is `default`.

    User info, a trailing dot and a port count as part of the host. `bare_hosts` strips them, so
    that `//me@example.com.:80` cannot bypass a rule for `example.com`.

    The join is salted by `id_column` to avoid skew when many pages share an address. Without that
    column the result is the same, but each address uses a single salt bucket.

    A null URL, or one without `://`, has an empty host and path. A rule without a host or a known
    verdict is ignored, and one with a null path matches every path. Duplicate pages are preserved,
    and the added columns replace existing columns of the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _lower_ascii(host), "path": path}
    )
    salt_column = unused_name("lot")
    n_salts = _BUCKETS_PER_TASK * get_parallelism(pages.sparkSession)
    salt_source = (
        col(id_column).cast("string") if id_column in parsed.columns else lit("")
    )
    parsed = parsed.withColumn(salt_column, pmod(F.hash(salt_source), lit(n_salts)))
    matched_rules = best_rules(
        parsed.select("host", "path", col(salt_column).alias("lot")).distinct(), rules
    )
    join_condition = expr("pages.host = fitting.host AND pages.path = fitting.path")
    join_condition &= col(salt_column) == col("fitting.lot")
    verdict = coalesce("fitting.verdict", lit(default)).alias("verdict")
    # Force a sort-merge join: addresses compress so well that Spark would underestimate their
    # size and broadcast them.
    joined = parsed.alias("pages").join(
        matched_rules.hint("merge").alias("fitting"), join_condition, "left"
    )
    return joined.select("pages.*", "fitting.rule", verdict).drop(salt_column)


@self_cleaning
def best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each address that matches a rule.

    `addresses` must be distinct and have `host` and `path` columns. Other columns are preserved.
    """
    full_key = concat("site", lit("/"), "path")
    valid_rules = materialize(
        rules.filter(col("host").rlike(r"^[^/]+\z") & col("verdict").isin(*VERDICTS))
        .select(_lower_ascii(col("host")), text_or_empty("path"), "verdict")
        .toDF("host", "path", "verdict")
        .groupBy("host", "path")
        .agg(expr("bool_or(verdict = 'block') AS blocks"))
        .withColumn("site", _reversed_host())
        .select("site", full_key.alias("prefix"), "blocks")
    )
    by_host = addresses.withColumn("key", _reversed_host())
    host_matches = join_prefixes(
        by_host, valid_rules.selectExpr("site AS prefix").distinct()
    )
    by_path = host_matches.withColumnRenamed("prefix", "site").withColumn(
        "key", full_key
    )
    # A prefix consists of the rule's reversed host, a dot, a slash and the rule's path.
    rule = expr("right(host, length(site) - 1) || substr(prefix, length(site) + 2)")
    best_match = max_by(
        struct("rule", "verdict"), struct(length("rule"), length("site"))
    )
    return (
        join_prefixes(by_path, valid_rules, flag="blocks")
        .withColumns({"rule": rule, "verdict": expr("IF(blocks, 'block', 'allow')")})
        .groupBy(addresses.columns)
        .agg(best_match.alias("winner"))
        .select(*addresses.columns, "winner.*")
    )


def join_prefixes(
    points: DataFrame, prefixes: DataFrame, flag: str | None = None
) -> DataFrame:
    """Join each of the distinct `points` to every distinct `prefix` that its `key` starts with.

    Prefix intervals nest, so those open at any position form a stack of increasing prefix length.
    The sweep encodes that stack as a bitmask with one bit per length: an interval's start sets its
    bit and its end clears it. Events are range-partitioned and swept in parallel, each partition
    starting from the state left by the preceding ones. A hot key spans several partitions.

    `flag` names a Boolean column of `prefixes` to include in the output. Each length then has one
    bit per flag value, so the value can be recovered from the bitmask.
    """
    prefix_code = 2 * length("prefix") + (col(flag).cast("int") if flag else 0)
    distinct_codes = list(
        iter_distinct_values(prefixes.select(prefix_code.alias("kind")), "kind")
    ) or [0]
    level_codes = lit(distinct_codes)
    mask_columns = [
        f"stack_{index}" for index in range((len(distinct_codes) + 63) // 64)
    ]

    # The byte FF never occurs in UTF-8, so appending it bounds every key with that prefix.
    endpoints = prefixes.select(
        expr("explode(array(binary(prefix), binary(prefix) || X'FF')) AS place"),
        (array_position(level_codes, prefix_code) - 1).cast("int").alias("level"),
    )
    toggle_exprs = [
        f"if(level DIV 64 = {index}, shiftleft(1L, level % 64), 0L) AS {name}"
        for index, name in enumerate(mask_columns)
    ]
    events = endpoints.selectExpr(
        "place", "false AS is_point", *toggle_exprs
    ).unionByName(
        points.selectExpr("*", "binary(key) AS place", "true AS is_point"),
        allowMissingColumns=True,
    )
    partitioned = events.repartitionByRange(
        "place", "is_point", xxhash64(*points.columns)
    )
    with_partition_id = materialize(
        partitioned.withColumn("range", spark_partition_id())
    )

    def cumulative_xor(window: Window) -> dict[str, Column]:
        return {name: bit_xor(name).over(window) for name in mask_columns}

    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    net_changes = with_partition_id.groupBy("range").agg(
        *(bit_xor(name).alias(name) for name in mask_columns)
    )
    # These rows have a null `place`, so each sorts first in its range.
    initial_states = net_changes.withColumns(cumulative_xor(preceding_ranges))
    sweep_window = Window.partitionBy("range").orderBy("place", "is_point")
    with_masks = with_partition_id.unionByName(
        initial_states, allowMissingColumns=True
    ).withColumns(
        cumulative_xor(
            sweep_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    )

    def is_open(_: Column, level: Column) -> Column:
        return getbit(array(*mask_columns)[shiftright(level, 6)], level % 64) == 1

    matches = with_masks.filter("is_point").withColumn(
        "kind", explode(F.filter(level_codes, is_open))
    )
    flag_columns = [expr("kind % 2 = 1").alias(flag)] if flag else []
    return matches.select(
        *points.columns, expr("left(key, kind DIV 2) AS prefix"), *flag_columns
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))
