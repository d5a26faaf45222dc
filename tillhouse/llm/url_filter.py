"""Allow or block web pages by URL rule, falling back to link-based host reputation when no rule matches.

The rules also seed two personalised PageRanks over the host link graph. Trust propagates along links,
since good hosts rarely link to bad ones (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates in reverse, to hosts that link to blocked hosts (Anti-TrustRank; Krishnan and Raj, 2006).
Only built-in Spark functions are used.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    stack,
    startswith,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import lower_ascii, checkpoint_corpus
from tillhouse.operators.checkpoints import Checkpoint
from tillhouse.operators.joins import join_skewed, union_all

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'<>\s]+)"""
)

# Maximum number of labels in a domain name.
MAX_LABELS = 127


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build the rules for ``classify_pages`` from short lists of strings like ``example.org/docs/``."""
    rules = [
        struct(lit(host), lit(slash + path), lit(verdict))
        for verdict, entries in (("allow", allow), ("block", block))
        for host, slash, path in (entry.partition("/") for entry in entries)
    ]
    rules_array = array(*rules).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    min_distrust: float = 0.3,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``host``, ``path`` and ``verdict``, which
    is "allow" or "block". A rule matches pages on its host and all subdomains by path prefix.
    The longest rule takes precedence, and ties resolve to "block".

    A host's seed trust and distrust are the fractions of its pages that the rules allow and block. A host whose
    name contains any of the lower-case ``blocked_words``, delimited by dots, dashes or digits, is seeded with full
    distrust and no trust. A page with no matching rule is blocked if, after ``propagate_trust``, its host's distrust
    is at least ``min_distrust`` and exceeds its trust. Links are deduplicated per host pair; self-links are ignored.

    A URL that is null or lacks "://" has an empty host and path, gets no rule or score, and is allowed. Null
    HTML has no links, and rules with a null field are ignored. Every row is classified, even with null or duplicate
    ids. Pages may be any length, other columns are ignored, and empty input produces empty output.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    links = regexp_extract_all(col("html").cast("string"), lit(LINK_HOST_PATTERN))
    parsed = checkpoint_corpus(
        pages.select(
            "page_id",
            lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
            array_distinct(links).alias("links"),
        )
    ).rows
    with_rules = _apply_rules(parsed.drop("links"), rules)

    def seed_score(verdict: str) -> Column:
        has_blocked_word = arrays_overlap(
            split("host", "[-.0-9]+"), lit(list(blocked_words)).cast("array<string>")
        )
        return avg(
            when(has_blocked_word, "block")
            .otherwise(col("verdict"))
            .eqNullSafe(verdict)
            .cast("double")
        )

    has_host = col("host") != ""
    seeds = (
        with_rules.filter(has_host)
        .groupBy("host")
        .agg(seed_score("allow").alias("trust"), seed_score("block").alias("distrust"))
    )
    edges = parsed.filter(has_host).select(
        col("host").alias("src"), explode("links").alias("dst")
    )
    scores = checkpoint_corpus(
        propagate_trust(
            seeds, edges.withColumn("dst", lower_ascii(col("dst"))), damping, tolerance
        )
    )

    scored = with_rules.join(scores.lookup(), "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, "block").otherwise("allow"))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def propagate_trust(
    seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds`` via ``edges`` (``src``, ``dst``).

    A host accumulates the mass it is seeded with or receives, and distributes ``damping`` times that mass evenly:
    trust along its outgoing links, distrust back along its incoming links. This is unnormalised personalised
    PageRank, so thresholds are independent of crawl size. Iteration stops once the total mass still to be
    propagated is at most ``tolerance``, so every score is within ``tolerance`` of its limit, even if a host
    receives many tiny contributions. The iteration count is logarithmic in the total seed mass: with the
    defaults, at most 54 for one seed and 139 for a million.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    transitions = checkpoint_corpus(_build_transitions(edges, damping))
    amounts = stack(lit(2), lit(True), "trust", lit(False), "distrust").alias(
        "is_trust", "amount"
    )
    total_mass = coalesce(F.sum("amount"), lit(0.0))
    deltas = [
        checkpoint_corpus(
            seeds.select("host", amounts).filter(col("amount") > 0), total=total_mass
        )
    ]
    # Each delta's mass is at most ``damping`` times the previous one's, so a geometric series bounds the remainder.
    while (
        transitions.count
        and deltas[-1].metrics["total"] * damping / (1 - damping) > tolerance
    ):
        deltas.append(
            checkpoint_corpus(
                _propagate_once(deltas[-1], transitions), total=total_mass
            )
        )

    def sum_mass(is_trust: bool) -> Column:
        return F.sum(when(col("is_trust") == is_trust, col("amount")).otherwise(0.0))

    contributions = union_all(delta.rows for delta in deltas)
    return contributions.groupBy("host").agg(
        sum_mass(True).alias("trust"), sum_mass(False).alias("distrust")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of trust or distrust that each ``host`` propagates to each ``receiver``."""
    bidirectional = stack(lit(2), lit(True), "src", "dst", lit(False), "dst", "src")
    links = edges.filter(col("src") != col("dst")).select("src", "dst").distinct()
    transitions = links.select(bidirectional.alias("is_trust", "host", "receiver"))
    shares = transitions.groupBy("is_trust", "host").agg(
        (damping / count("*")).alias("share")
    )
    return join_skewed(transitions, shares, ["is_trust", "host"])


def _propagate_once(delta: Checkpoint, transitions: Checkpoint) -> DataFrame:
    contributions = transitions.rows.join(delta.lookup(), ["is_trust", "host"])
    amount = F.sum(col("amount") * col("share")).alias("amount")
    return contributions.groupBy(col("receiver").alias("host"), "is_trust").agg(amount)


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict``. Rules are joined once per host, so a long rule list adds no per-page cost."""
    domain = lower_ascii(col("host"))
    path = col("path")
    verdict = col("verdict")
    rule = struct(
        length(concat(domain, path)).alias("length"),
        when(verdict.isin("allow", "block"), verdict)
        .otherwise(
            raise_error(concat(lit("A rule must allow or block, not "), verdict))
        )
        .alias("verdict"),
        concat(domain, path).alias("rule"),
        path,
    )
    domain_rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        domain.alias("domain"), rule.alias("rule")
    )

    label_counts = sequence(lit(1), least(size(split("host", r"\.")), lit(MAX_LABELS)))
    domains = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    hosts = pages.select("host").filter(col("host") != "").distinct()
    candidates = checkpoint_corpus(
        hosts.withColumn("domain", explode(domains))
        .join(domain_rules, "domain")
        .select("host", "rule")
    )
    host_rules = candidates.rows.groupBy("host").agg(collect_set("rule").alias("rules"))

    best_rule = array_max(
        F.filter("rules", lambda candidate: startswith(path, candidate["path"]))
    )
    matched = join_skewed(
        pages, candidates.lookup(host_rules), ["host"], "left"
    ).withColumn("best", best_rule)
    return matched.select(*pages.columns, "best.rule", "best.verdict")
