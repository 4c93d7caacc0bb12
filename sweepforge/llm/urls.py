"""Judge web addresses by host rules and, where none fits, by boosted trees.

Rules name a host and the start of a path; the longest that fits decides. The
trees learn from all addresses, and those that no rule blocks count as allowed.
So an address without a rule is blocked only if rules block most of those like
it, and a rule for one path says little about the rest of a large domain. The
features are those of the address alone: lengths, depth, shares of digits and
other signs, entropy, parameter counts and how often rules block other addresses
with the same host suffix.

Defined cases: a null address or one without ``://`` has an empty host and path,
fits no rule and is judged by its features; if the rules block no address, all
are allowed. Rows keep no other columns.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepforge.llm.sampling import sample_by_label
from sweepforge.llm.store import saved

BLOCK, ALLOW = "block", "allow"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
#: Addresses per verdict that the trees are fitted on at most (about).
SAMPLE = 20_000
TREES, DEPTH = 8, 4
#: An address's suffix share is counted over the other folds, so that it does not tell the address's own label.
FOLDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path begins ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    signs, n = F.split(text, ""), F.greatest(F.char_length(text), F.lit(1))
    share = lambda s: F.size(F.filter(signs, lambda x: x == s)) / n
    return F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda a, s: a - share(s) * F.log2(share(s) + 1e-12))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how an address is written."""
    text = F.coalesce(url, F.lit(""))
    n = F.greatest(F.char_length(text), F.lit(1))
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern))
    return {
        "length": F.char_length(text), "host_length": F.char_length(host), "path_length": F.char_length(path),
        "depth": count(path, "/[^/]"), "labels": count(host, r"[^.]+"), "digit_share": count(text, "[0-9]") / n,
        "sign_share": count(text, "[^A-Za-z0-9]") / n, "hyphens": count(host, "-"), "entropy": _entropy(host),
        "parameters": count(text, "[?&][^=&#]+="), "secure": text.startswith("https").cast("int"),
    }


def judge(pages: DataFrame, url: str = "url", key: str = "page_id", rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, suffix_blocked`` for every row."""
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    ruled = F.element_at(F.create_map(*[F.lit(x) for r in rules.items() for x in r]), F.col("rule"))
    rows = (rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("ruled", F.when(F.col("rule").isNotNull(), ruled))
            .withColumn("suffix", F.regexp_extract("host", r"([^.]+\.)?[^.]*$", 0))
            .withColumns({n: F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in features.items()}).drop("url"))
    rows = saved(rows, "address-features")
    blocked = F.when(F.col("ruled") == BLOCK, 1.0).otherwise(0.0)
    n, share = rows.agg(F.count("*"), F.avg(blocked)).first()
    if share in (None, 0.0, 1.0):
        return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(ALLOW)).alias("verdict"), F.lit(share).cast("double").alias("suffix_blocked"))
    fold = F.pmod(F.xxhash64("host", "path"), F.lit(FOLDS)).cast("int")
    others = lambda value, i: F.sum(F.when(fold != i, value).otherwise(0.0))
    suffixes = rows.groupBy("suffix").agg(F.array(*[
        (others(blocked, i) + 10 * share) / (others(F.lit(1.0), i) + 10) for i in range(FOLDS)]).alias("shares"))
    rows = rows.join(suffixes, "suffix").withColumn("suffix_blocked", F.col("shares")[fold]).withColumn("label", blocked)
    rows = VectorAssembler(inputCols=[*features, "suffix_blocked"], outputCol="features").transform(rows)
    # Weights undo the uneven sampling, so that chances are those of the whole table.
    weight = F.greatest(F.lit(1.0), F.when(F.col("label") == 1.0, n * share).otherwise(n * (1 - share)) / SAMPLE)
    sample = saved(sample_by_label(rows, "label", F.struct("host", "path", "page_id"), SAMPLE)
                   .select("features", "label", weight.alias("weight")).repartition(4), "address-sample")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, maxMemoryInMB=64, weightCol="weight").fit(sample)
    chance = vector_to_array("probability")[1]
    judged = model.transform(rows)
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", F.when(chance >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "suffix_blocked")
