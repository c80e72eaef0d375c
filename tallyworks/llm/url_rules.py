"""URL allow and block rules, matched by a sort-merge range join using built-in Spark functions.

With their labels reversed, a host and all its subdomains share a prefix (`com.example.`), and all
keys with a given prefix form a contiguous interval in sort order. The interval boundaries are
sorted together with the URLs. A sweep line pushes a rule where its interval opens and pops it where
it closes, so at each URL the stack holds exactly the matching rules. The first sweep matches rule
hosts, and the second matches rule paths under each of those hosts.

Neither side is broadcast and host is never a join key, so this handles as many rules as URLs, and
skewed data where one host accounts for most of the URLs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordered import with_running_sums

ALLOW, BLOCK = "allow", "block"

_SLOTS_PER_WORD = 62
_OPEN, _PROBE, _CLOSE = range(3)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no `://`."""
    pattern = r"://([^/?#]*+)([^?#]*+)"
    host, path = (
        F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2)
    )
    return _ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the `host`, `path`, best matching `rule` and `verdict` for each `page_id` and `url`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    broken by the longer host. A rule listed with both verdicts blocks. A null path matches every
    path, a rule without a host or verdict is ignored, and an unknown verdict raises `ValueError`.

    If no rule matches, as with a null or malformed URL, `rule` is null and the verdict is
    `default`. Every input row gets a verdict, including duplicates and rows with a null id.
    """
    rules = (
        rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    for invalid_rule in rules.filter(~F.col("verdict").isin(ALLOW, BLOCK)).take(1):
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {invalid_rule['verdict']!r}"
        )
    host, path = parse_host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    rule_hosts = rules.select(
        _host_key("host").alias("key"), F.lit("").alias("tag")
    ).distinct()
    host_matches = (
        _match_prefixes(urls.withColumn("key", _host_key("host")), rule_hosts)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", *urls.columns, F.explode_outer("stack.size").alias("size"))
        .withColumn("rule_host", F.right("host", F.col("size") - 1))
        .withColumn("key", _path_key("rule_host", "path"))
    )

    rule_paths = rules.select(
        _path_key("host", "path").alias("key"), F.col("verdict").alias("tag")
    )
    longest = F.try_element_at("stack", F.lit(-1))
    rule = F.left(F.concat("rule_host", "path"), longest["size"] - 1)
    candidate = F.struct(
        longest["size"],
        F.length("rule_host"),
        rule.alias("rule"),
        longest["tag"].alias("verdict"),
    )
    return (
        _match_prefixes(host_matches, rule_paths)
        .groupBy("row", *urls.columns)
        .agg(F.max(F.when(longest.isNotNull(), candidate)).alias("best"))
        .select(
            *urls.columns,
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` with the `size` and `tag` of each prefix of a probe's `key`, shortest first.

    `prefixes` has a unique `key` and a low-cardinality `tag`. Prefixes of the same key differ in
    length, so the stack is stored as a bitmask with one slot per size and tag. A push adds a bit
    and a pop subtracts it, which makes the sweep a running sum that can be partitioned anywhere.
    Only the slot list is collected to the driver, and the longest rule bounds its size.
    """
    slot = F.struct(F.length("key").alias("size"), "tag")
    slots = sorted(row[0] for row in prefixes.select(slot).distinct().collect())
    slot_lookup = F.arrays_zip(
        F.lit([size for size, _ in slots]), F.lit([tag for _, tag in slots])
    ).cast("array<struct<size: int, tag: string>>")
    mask_cols = [f"bits_{i}" for i in range(len(slots) // _SLOTS_PER_WORD + 1)]

    def word_index(index: Column) -> Column:
        return F.floor(index / _SLOTS_PER_WORD).cast("int")

    def bit_mask(index: Column) -> Column:
        shift = (index % _SLOTS_PER_WORD).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), shift)

    # 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key with that prefix.
    index = F.array_position(slot_lookup, slot) - 1
    is_open = F.col("event") == _OPEN
    sort_key = F.col("key").cast("binary")
    delta = F.when(is_open, bit_mask(index)).otherwise(-bit_mask(index))
    boundaries = prefixes.withColumn("event", F.explode(F.lit([_OPEN, _CLOSE]))).select(
        F.when(is_open, sort_key)
        .otherwise(F.concat(sort_key, F.lit(b"\xff")))
        .alias("place"),
        "event",
        *[
            F.when(word_index(index) == i, delta).alias(name)
            for i, name in enumerate(mask_cols)
        ],
    )
    events = probes.withColumns({"place": sort_key, "event": F.lit(_PROBE)}).drop("key")
    events = events.unionByName(boundaries, allowMissingColumns=True)

    state_cols = {f"open_{name}": name for name in mask_cols}
    probe_states = with_running_sums(events, ["place", "event"], state_cols).filter(
        F.col("event") == _PROBE
    )
    state = F.array(*state_cols)
    stack = F.filter(
        slot_lookup,
        lambda _, i: F.get(state, word_index(i)).bitwiseAND(bit_mask(i)) != 0,
    )
    return probe_states.select(*probes.drop("key").columns, stack.alias("stack"))


def _host_key(host_col: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(host_col: str, path_col: str) -> Column:
    """Build a host/path key. Hosts contain no slash, so keys never prefix-match across hosts."""
    return F.concat(host_col, F.lit("/"), path_col)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
