"""URL verdicts by a weighted vocabulary, under explicit host and path rules.

An Aho-Corasick automaton finds the vocabulary's terms in all that follows
``://``, query and fragment too, with percent signs decoded; a term counts where
no letter or digit touches it. Each distinct term adds its weight once: one
strict term reaches the limit alone, soft terms together. The vocabulary is the
file ``url_terms.txt`` beside this module, or any other mapping.

A rule (verdict, host, path) fits its host, all subdomains and all paths that
begin with its path; the longest fitting rule overrides the vocabulary.

A null url, or one without ``://``, has an empty host and path, meets no rule
and is allowed. Repeated rows are judged one by one. Columns named like those
that are added are replaced, other columns stay.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Summed weight from which a url is blocked; a strict term has it alone.
LIMIT = 3


def read_vocabulary(path: Path) -> dict[str, int]:
    """Terms with their weights from a file of lines like ``3 casino poker``; # begins a comment."""
    found = {}
    for line in path.read_text(encoding="utf-8").splitlines():
        weight, *terms = line.partition("#")[0].split() or ["0"]
        found |= dict.fromkeys(terms, int(weight))
    return found


VOCABULARY = read_vocabulary(Path(__file__).with_name("url_terms.txt"))

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))

_TOUCHING = frozenset(string.ascii_lowercase + string.digits)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def after_scheme(url: Column) -> Column:
    """All that follows the first ``://``, percent signs decoded where they can be."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://(.*)", 1)
    return F.coalesce(F.try_url_decode(rest), rest, F.lit(""))


def term_weight(text: Column, vocabulary: Mapping[str, int]) -> Column:
    """Summed weight of the distinct vocabulary terms (lower case) that stand free in ``text``."""
    built: list[ahocorasick.Automaton] = []

    def weigh(value: str, automaton: ahocorasick.Automaton) -> int:
        found = set()
        for end, term in automaton.iter(value):
            before = end - len(term)
            if (before < 0 or value[before] not in _TOUCHING) and value[end + 1: end + 2] not in _TOUCHING:
                found.add(term)
        return sum(vocabulary[term] for term in found)

    @F.pandas_udf("long")
    def weight(values: pd.Series) -> pd.Series:
        if not built:
            automaton = ahocorasick.Automaton()
            for term in vocabulary:
                automaton.add_word(term, term)
            automaton.make_automaton()
            built.append(automaton)
        return values.map(lambda value: weigh(value, built[0]))

    return weight(text) if vocabulary else F.lit(0).cast("long")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               vocabulary: Mapping[str, int] = VOCABULARY, limit: int = LIMIT) -> DataFrame:
    """``pages`` with host, path, the rule that decides (null: none), term weight and verdict."""
    host, path = F.col("host"), F.col("path")
    rule = verdict = F.lit(None).cast("string")
    for decision, of_host, of_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(of_path)
        rule = F.when(fits, F.lit(of_host + of_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
            .withColumn("term_weight", term_weight(F.lower(after_scheme(F.col("url"))), vocabulary))
            .withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("term_weight") >= limit, "block")
                                              .otherwise("allow"))))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "term_weight")
