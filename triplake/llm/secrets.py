"""Find secrets in texts with regular expressions behind a trigram inverted index.

Each rule's expression is parsed into a Boolean trigram query: alternatives, each naming
trigrams that every match contains. The index lists, for every trigram that some query
names, the texts holding it. Intersecting those postings leaves a few candidate texts per
rule, and only they are searched with the expression. A rule without mandatory trigrams
(a run of hexadecimal digits, say) searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of `pattern` whose `group` has min_chars characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    SecretRule("hex", r"[0-9a-f]+", min_chars=24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("forge_token", r"gh[opsu]_[A-Za-z0-9]+", min_chars=40),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
#: Expansions of one expression beyond which the parts so far are cut off with a gap.
MAX_ALTERNATIVES = 64
GAP = "\0"


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams; every match holds all trigrams of one of them.

    An empty list means that some match may hold no known trigram.
    """
    alternatives = {
        frozenset(run[i : i + 3] for run in text.lower().split(GAP) for i in range(len(run) - 2))
        for text in _expansions(re._parser.parse(pattern))
    }
    if frozenset() in alternatives:
        return []
    return sorted(sorted(a) for a in alternatives if not any(b < a for b in alternatives))


def _expansions(items) -> set[str]:
    """Texts that cover all matches of a parsed expression, with gaps for unknown parts."""
    texts = {""}
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "BRANCH":
            part = set().union(*map(_expansions, value[1]))
        elif name == "SUBPATTERN":
            part = _expansions(value[-1])
        elif name == "IN" and len(value) <= 4 and all(str(o) == "LITERAL" for o, _ in value):
            part = {chr(v) for _, v in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            part = {""} | _expansions(value[2])
        elif name == "MAX_REPEAT" and value[0] > 0:
            part = {text + GAP for text in _expansions(value[2])}
        elif name in ("AT", "ASSERT_NOT"):
            continue
        else:
            part = {GAP}
        if len(texts) * len(part) > MAX_ALTERNATIVES:
            part = {GAP}
        texts = {a + b for a, b in product(texts, part)}
    return texts


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int>>")


def _matches(text: Column, rule: SecretRule) -> Column:
    """Kept matches as structs of start, end; leftmost and not overlapping, in code points.

    The text between matches and the matches themselves give the positions as running
    sums of their lengths.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    valued = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(found, F.char_length).alias("size"),
        F.transform(valued, F.char_length).alias("valued"),
    )
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.coalesce(item["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.when(item["valued"] >= rule.min_chars, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.aggregate(steps, start, step, lambda state: state["spans"])


def _named(spans: Column, rank: int, kind: str) -> Column:
    def named(span: Column) -> Column:
        parts = {"start": span["start"], "rank": F.lit(rank), "end": span["end"], "kind": F.lit(kind)}
        return F.struct(*(value.alias(name) for name, value in parts.items()))

    return F.transform(spans, named)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index over the given trigrams: a row for each trigram and text_key holding it."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(F.col("lowered"), trigram))
    return (
        texts.select("text_key", F.lower("text").alias("lowered"))
        .select("text_key", F.explode(held).alias("trigram"))
    )


def candidates(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """text_key and the kinds of secret whose trigram query the text satisfies."""
    holds = {t: F.max(F.when(F.col("trigram") == t, True).otherwise(False)) for t in _all_trigrams(queries)}
    flags = postings.groupBy("text_key").agg(*(flag.alias(f"has_{i}") for i, flag in enumerate(holds.values())))
    has = {t: F.col(f"has_{i}") for i, t in enumerate(holds)}
    both, either = lambda a, b: a & b, lambda a, b: a | b
    meets = [
        F.when(reduce(either, (reduce(both, (has[t] for t in clause)) for clause in clauses)), F.lit(kind))
        for kind, clauses in queries.items()
    ]
    return (
        flags.select("text_key", F.array_compact(F.array(*meets)).alias("kinds"))
        .where(F.size("kinds") > 0)
    )


def _all_trigrams(queries: dict[str, list[list[str]]]) -> list[str]:
    return sorted({t for clauses in queries.values() for clause in clauses for t in clause})


def _may_match(text: Column, rule: SecretRule) -> Column:
    """Whether a text is worth searching for a rule without trigrams.

    A run of one class of characters must be as long as the rule asks; other expressions
    are tried as they are.
    """
    one_class = re.fullmatch(r"\[[^\[\]\\]+\]\+", rule.pattern) and rule.group == 0
    return text.rlike(f"{rule.pattern[:-1]}{{{rule.min_chars}}}" if one_class else rule.pattern)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES, into: str = "secrets") -> DataFrame:
    """All rows and columns of docs plus a column `into`, an array of (start, rank, end, kind) by start.

    docs needs doc_id and text. Positions count code points and ends are exclusive; rank is
    the place of the kind among the rules and breaks ties. A null text has no secrets, a
    repeated row is reported each time. docs may not have a column of that name or one
    starting with secret_scan_.

    Texts are known to the index by a 64-bit hash of id and text. If two rows share one,
    both are searched for the kinds of either, which changes no result.
    """
    if into in docs.columns:
        raise ValueError(f"there is a column {into} already")
    queries = {rule.kind: clauses for rule in rules if (clauses := trigram_query(rule.pattern))}
    text = F.coalesce("text", F.lit(""))
    if not queries:
        spans = [F.when(_may_match(text, rule), _named(_matches(text, rule), rank, rule.kind)).otherwise(_named(_no_spans(), rank, rule.kind)) for rank, rule in enumerate(rules)]
        return docs.withColumn(into, F.array_sort(F.concat(*spans)))
    key = F.xxhash64("doc_id", "text")
    postings = trigram_postings(docs.select(key.alias("text_key"), "text"), _all_trigrams(queries))
    found = candidates(postings, queries).select(
        F.col("text_key").alias("secret_scan_key"), F.col("kinds").alias("secret_scan_kinds")
    )
    spans = []
    for rank, rule in enumerate(rules):
        if rule.kind in queries:
            searched = F.array_contains("secret_scan_kinds", rule.kind)
        else:
            searched = _may_match(text, rule)
        spans.append(F.when(searched, _named(_matches(text, rule), rank, rule.kind)).otherwise(_named(_no_spans(), rank, rule.kind)))
    return (
        docs.join(found, key == F.col("secret_scan_key"), "left")
        .withColumn(into, F.array_sort(F.concat(*spans)))
        .drop("secret_scan_key", "secret_scan_kinds")
    )


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES, mask: str = "[secret]") -> DataFrame:
    """docs with every secret in text replaced by mask; overlapping secrets become one mask.

    Other columns stay as they are. Rows without secrets keep their text, null included.
    """
    secrets = "secrets"
    while secrets in docs.columns:
        secrets += "_found"
    found = find_secrets(docs, rules, secrets)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], gap, F.lit(mask))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    masked = F.aggregate(
        secrets, start, cut, lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.lit(2**31 - 1)))
    )
    text = F.when(F.size(secrets) > 0, masked).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)
