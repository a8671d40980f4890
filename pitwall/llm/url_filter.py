"""URL filter: host and path rules first, then two character language models.

One variable-order Markov model is fitted on accepted URLs, one on rejected
ones.  A URL passes when its log-likelihood per character is higher under the
first than under the second by a threshold calibrated on URLs held back from
the fit.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import read_table

#: URLs of each class, chosen by hash, that the models are fitted on.
SAMPLE_URLS = 5_000

#: (host, path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


@dataclass
class MarkovModel:
    """Characters given up to ``order`` before them; a context backs off to the next shorter one.

    Witten-Bell smoothing: a context with n characters seen, t of them
    different, gives t / (n + t) of its probability to the shorter context; the
    empty context shares its part among 256 characters.
    """

    order: int
    seen: Counter
    total: Counter
    kinds: Counter

    @classmethod
    def fit(cls, texts: Sequence[str], order: int = 5) -> MarkovModel:
        seen: Counter = Counter()
        for text in texts:
            text = f"\n{text}\n"
            for i in range(1, len(text)):
                seen.update((text[i - k : i], text[i]) for k in range(min(order, i) + 1))
        total: Counter = Counter()
        kinds: Counter = Counter()
        for (context, _), n in seen.items():
            total[context] += n
            kinds[context] += 1
        return cls(order, seen, total, kinds)

    def log_likelihood(self, text: str) -> float:
        text = f"\n{text}\n"
        score = 0.0
        for i in range(1, len(text)):
            p = 1 / 256
            for k in range(min(self.order, i) + 1):
                context = text[i - k : i]
                if context not in self.total:
                    break
                n, t = self.total[context], self.kinds[context]
                p = (self.seen.get((context, text[i]), 0) + t * p) / (n + t)
            score += math.log(p)
        return score


@dataclass
class UrlClassifier:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    @classmethod
    def fit(cls, accepted: Sequence[str], rejected: Sequence[str]) -> UrlClassifier:
        """Every fifth URL is held back; the threshold gives them the best mean accuracy of both classes."""
        parts = [[x for i, x in enumerate(urls) if i % 5] for urls in (accepted, rejected)]
        model = cls(*(MarkovModel.fit(part) for part in parts))
        held = [sorted(map(model.ratio, urls[::5])) for urls in (accepted, rejected)]
        if all(held):
            marks = sorted({*held[0], *held[1]})
            rate = lambda t: sum(s >= t for s in held[0]) / len(held[0]) + sum(s < t for s in held[1]) / len(held[1])
            best = max(map(rate, marks))
            model.threshold = min((t for t in marks if rate(t) == best), key=abs)
        return model

    def ratio(self, url: str) -> float:
        """Difference of the log-likelihoods per character; 0 for an empty URL."""
        return (self.accepted.log_likelihood(url) - self.rejected.log_likelihood(url)) / len(url) if url else 0.0


def with_rules(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and the rule's verdict (null where none fits) to ``pages(url)``.

    A rule fits its host and the host's subdomains where the path starts with
    the rule's; the longest fitting rule wins.  A null URL, or one without
    ``://``, has an empty host and path.
    """
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    named = pages.withColumns(
        {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))}
    )
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for at, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == at) | F.col("host").endswith(f".{at}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, at + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return named.withColumns({"rule": rule, "verdict": verdict})


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """One row (page_id, host, path, rule, verdict, score) per row of ``pages(page_id, url)``.

    The URLs that the rules allow or block are the examples to learn from, at
    most ``sample_urls`` different ones of each.  ``score`` is the ratio less the
    threshold, null where a rule decided; ``allow`` means 0 or more.  A null URL
    counts as empty text.  Without examples of a class the ratio says nothing
    about it and only the other model's fit counts; an empty table gives an empty result.
    """
    ruled = with_rules(pages.select("page_id", "url"), rules)

    def examples(verdict: str) -> list[str]:
        urls = ruled.where(F.col("verdict") == verdict).select("url").distinct()
        return [r.url for r in urls.orderBy(F.xxhash64("url"), "url").limit(sample_urls).collect()]

    model = UrlClassifier.fit(examples("allow"), examples("block"))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            open_ = batch["verdict"].isna()
            score = batch["url"].where(open_).map(lambda u: model.ratio(u or "") - model.threshold, na_action="ignore")
            score = score.mask(open_ & batch["url"].isna(), -model.threshold).astype("float64")
            batch["score"] = score
            batch["verdict"] = batch["verdict"].mask(open_, (score >= 0).map({True: "allow", False: "block"}))
            yield batch.drop(columns="url")

    return ruled.mapInPandas(decide, "page_id long, host string, path string, rule string, verdict string, score double")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(read_table(spark, tables_dir, "pages"))
