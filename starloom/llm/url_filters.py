"""Judging URLs by a list of host and path rules.

A host written label by label from its top domain (``net.example.www.``) makes
a host and all its subdomains one interval of sorted keys.  Judging URLs is then
a merge of two sorted lists: rules whose interval covers the current host nest,
so they form a stack, and only those are compared by path.

URLs are sorted inside the partitions they are in, and the sorted rules go to
every task, so no URL is shuffled and a host with very many URLs does no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.blocks import in_blocks

_KEY, _RULE_HOST = "_host_key", "_rule_host"

#: Host key, path, rule and verdict.
Rule = tuple[str, str, str, str]


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """A host's labels from the top domain down, each followed by a dot."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def sweep(keys: Iterable[tuple[str, str]], rules: list[Rule]) -> Iterator[Rule | None]:
    """For each ``(host key, path)``, sorted by key, the winning rule or None.

    ``rules`` are sorted by key.
    """
    active: list[Rule] = []
    upcoming = 0
    for key, path in keys:
        while upcoming < len(rules) and rules[upcoming][0] <= key:
            rule = rules[upcoming]
            while active and not rule[0].startswith(active[-1][0]):
                active.pop()
            active.append(rule)
            upcoming += 1
        while active and not key.startswith(active[-1][0]):
            active.pop()
        fitting = [rule for rule in active if path.startswith(rule[1])]
        yield max(fitting, key=_precedence) if fitting else None


def _precedence(rule: Rule) -> tuple:
    host, _, text, verdict = rule
    return len(text), len(host), verdict == "block"


def _better(new: Rule | None, host: str | None, text: str | None, verdict: str) -> tuple[str | None, str | None, str]:
    """Host key, rule and verdict of the new rule or of the one found before, whichever wins."""
    if new and (text is None or _precedence(new) > _precedence((host, "", text, verdict))):
        return new[0], new[2], new[3]
    return host, text, verdict


def judge_urls(
    urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", block_chars: int = 32 << 20
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  A rule fits its host and all subdomains, if the URL's path
    starts with the rule's.  The longest fitting rule (host and path together)
    wins, then the one with the longer host, then ``block``.  Without a fitting
    rule, ``rule`` is NULL and ``verdict`` is ``default``.

    A NULL URL or one without ``://`` has an empty host and path, which only a
    rule without a host fits.  NULLs in a rule count as empty.  All rows and
    other columns stay; columns with the names of the four results are
    replaced.  The rules are shipped in blocks of ``block_chars`` characters,
    and a longer list takes one sweep for each block.
    """
    spark = urls.sparkSession
    url = urls[url_col]
    judged = (
        urls.withColumns({"host": url_host(url), "path": url_path(url), _KEY: host_key(url_host(url))})
        .withColumns({_RULE_HOST: F.lit(None).cast("string"), "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
        .sortWithinPartitions(_KEY)
    )
    host, path = F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))
    keyed_rules = rules.select(host_key(host), path, F.concat(host, path), "verdict")
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in judged.schema])

    for block in in_blocks(keyed_rules, block_chars):
        shipped = spark.sparkContext.broadcast(sorted(tuple(rule) for rule in block))

        def judge(batches, shipped=shipped):
            import pyarrow as pa

            def held():
                for batch in batches:
                    waiting.append(batch)
                    yield from zip(batch.column(_KEY).to_pylist(), batch.column("path").to_pylist())

            waiting: list[pa.RecordBatch] = []
            winners = sweep(held(), shipped.value)
            for first in winners:
                batch = waiting.pop()
                found = [first, *(next(winners) for _ in range(batch.num_rows - 1))]
                names = _RULE_HOST, "rule", "verdict"
                best = map(_better, found, *(batch.column(name).to_pylist() for name in names))
                for name, values in zip(names, zip(*best)):
                    at = batch.schema.get_field_index(name)
                    batch = batch.set_column(at, batch.schema.field(at), pa.array(values, pa.string()))
                yield batch

        judged = judged.mapInArrow(judge, schema)
    return judged.drop(_KEY, _RULE_HOST)
