"""URL filter: listed rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import with_computed


#: The model blocks a URL from this probability on. A page blocked by mistake is lost, so it is above one half.
BLOCK_FROM = 0.7


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and, below them, for paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both empty if it is null or has no `://`.

    The host runs from behind the first `://` to the next `/`, `?`, `#` or the end, with A-Z as
    a-z; the path from there to the next `?`, `#` or the end.
    """
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The name of the longest rule that fits, or null."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.name))
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def character_ngrams(text: Column, mark: str, sizes: Sequence[int] = (2, 3, 4)) -> Column:
    """All runs of 2 to 4 characters of `^text$`, each behind `mark`. Time grows with the length."""
    letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")

    def runs(chars: Column, n: int) -> Column:
        starts = F.when(F.size(chars) >= n, F.sequence(F.lit(0), F.size(chars) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), *[F.get(chars, i + k) for k in range(n)]))

    # One-element array: the letters are split once, not for each run.
    return F.flatten(F.transform(F.array(letters), lambda chars: F.concat(*[runs(chars, n) for n in sizes])))


def _ngrams(host: Column, path: Column) -> Column:
    return F.concat(character_ngrams(host, "h"), character_ngrams(path, "p"))


def train_url_model(labelled: DataFrame, buckets: int = 1 << 16) -> PipelineModel | None:
    """Logistic regression on the hashed character n-grams of host and path of `labelled` (url, verdict).

    The table is meant to be small. Both verdicts, `block` and `allow`, weigh the same however
    often they occur; other rows don't count. None if one of them is missing.
    """
    host, path = split_url(F.col("url"))
    rows = labelled.where("verdict in ('block', 'allow')").select("verdict", _ngrams(host, path).alias("terms")).coalesce(1)
    counts = {r["verdict"]: r["count"] for r in rows.groupBy("verdict").count().collect()}
    if len(counts) < 2:
        return None
    blocked = F.col("verdict") == "block"
    rows = rows.select("terms", blocked.cast("double").alias("label"), F.when(blocked, 1 / counts["block"]).otherwise(1 / counts["allow"]).alias("weight"))
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets, binary=True)
    regression = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50, standardization=False)
    return Pipeline(stages=[hashed, regression]).fit(rows)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame, id_col: str = "page_id") -> DataFrame:
    """(page_id, host, path, rule, verdict, p_block) for each row of `pages` (page_id, url).

    A URL that a rule fits gets the verdict of the longest such rule. The rest is judged by the
    model learned from `labelled` (url, verdict): `block` if its probability is BLOCK_FROM or more.
    Where that table lacks one of the verdicts, there is nothing to learn, p_block is 0 and the
    rest is allowed. So are URLs without host and path: null ones and those without `://`.
    """
    host, path = split_url(F.col("url"))
    parts = with_computed(pages.select(id_col, "url"), "parts", F.struct(host.alias("host"), path.alias("path")))
    parts = parts.select(id_col, "parts.host", "parts.path")
    parts = with_computed(parts, "rule", match_rule(F.col("host"), F.col("path"), rules))
    model = train_url_model(labelled)
    if model is None:
        judged = parts.withColumn("p_block", F.lit(0.0))
    else:
        judged = model.transform(with_computed(parts, "terms", _ngrams(F.col("host"), F.col("path"))))
        p_block = F.when(F.concat("host", "path") == "", 0.0).otherwise(vector_to_array("probability")[1])
        judged = judged.withColumn("p_block", p_block)
    listed = [F.when(F.col("rule") == r.name, F.lit(r.verdict)) for r in rules]
    verdict = F.coalesce(*listed, F.when(F.col("p_block") >= BLOCK_FROM, "block").otherwise("allow"))
    return judged.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "p_block")
