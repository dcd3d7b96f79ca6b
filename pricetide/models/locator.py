"""Locate the price on a page without hard-coded selectors.

Every amount on a page is a candidate, with features from the surrounding markup and text. A
logistic regression is trained on pages labelled by rule-based extraction or the price history.
Each training example is also included without its IDs and class names, so the model still works
when a redesign renames them.

A sold-out page may still show prices, so stock-out keywords and their locations are also learned,
using the days on which the rules could still determine availability.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import is_in_days
from pricetide.functions.markup import read_markup
from pricetide.functions.money import parse_amount_cents, to_amount
from pricetide.models.page_cues import CUE_SEPARATOR, SELECTOR_CUE_PREFIX, read_cues
from pricetide.operators.days import list_days
from pricetide.operators.extraction import extract_prices
from pricetide.operators.observations import KEY_COLUMNS, filter_positive
from pricetide.operators.skew import join_lookup, salted_join
from pricetide.scratch import materialize

_NUM_HASH_BUCKETS = 4096
_TOLERANCE = 1e-4
# Training raises an error if it has not converged within this many iterations.
_MAX_ITERATIONS = 1000
# A word indicates a stock-out if at least this fraction of the pages containing it are sold out.
_NOTICE_PRECISION = 0.8


class NotConvergedError(RuntimeError):
    """Raised when a model fails to converge to the required tolerance."""


def locate_prices(
    sites: Mapping[str, DataFrame],
    tracked: DataFrame,
    prices: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return model and rule-based prices for each `site`, day and product that has a page.

    `sites` maps one or more site names to captured pages. Rule-based results from one site also
    label the same day's page on the others. `located_price` is null if the page shows a stock-out
    `notice` or no amount reaches `min_confidence`. `recovered` flags prices that the model found
    and the rules missed.
    """
    stored_prices = filter_positive(prices).select(
        *KEY_COLUMNS, F.col("cents").alias("stored_cents")
    )
    rule_cents = F.when(F.col("cents") > 0, F.col("cents"))
    cross_site_window = Window.partitionBy(*KEY_COLUMNS)
    true_cents = F.coalesce(
        rule_cents, F.max(rule_cents).over(cross_site_window), "stored_cents"
    )
    observations = materialize(
        _union_sites(sites, lambda pages: extract_prices(pages, tracked))
        .filter(F.col("status") != "no_page")
        .join(stored_prices, KEY_COLUMNS, "left")
        .withColumn(
            "sold_out",
            F.bool_or(F.col("status") == "unavailable").over(cross_site_window),
        )
        .withColumn("true_cents", F.when(~F.col("sold_out"), true_cents))
    )
    cues = materialize(_union_sites(sites, _extract_page_cues))
    rows_to_score = observations.filter(F.col("status") != "unavailable")
    return _with_located_prices(
        observations, rows_to_score, cues, min_confidence
    ).select(
        "site",
        *KEY_COLUMNS,
        "seq",
        F.col("status").alias("rule_status"),
        to_amount(rule_cents).alias("rule_price"),
        to_amount("located_cents").alias("located_price"),
        "best.place",
        "best.confidence",
        "notice",
        (rule_cents.isNull() & F.isnotnull("located_cents")).alias("recovered"),
    )


def extract_redesign_prices(
    new_pages: DataFrame,
    old_pages: DataFrame,
    tracked: DataFrame,
    prices: DataFrame,
    held_out_days: int = 4,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Train on a new site's markup using known prices, then score each day's latest capture.

    Returns `price_date, product, pricing, seq, held_out, known_price, price`. `known_price` is the
    rule-based price from the old site, falling back to the stored price. The new site's last
    `held_out_days` are excluded from training for evaluation. `price` depends only on the page and
    the pricing: it is 0 for a stock-out and null if no amount reaches `min_confidence`.
    """
    days = list_days(new_pages)
    holdout_start = max(days, default=date(1970, 1, 1)) - timedelta(
        days=held_out_days - 1
    )
    latest_captures = new_pages.groupBy("price_date", "url").agg(
        F.max("seq").alias("seq")
    )
    rule_prices = extract_prices(old_pages, tracked, days).filter(
        "status IN ('ok', 'unavailable')"
    )
    stored_prices = prices.filter(is_in_days("price_date", days))
    label_cents = F.when(~F.col("held_out"), F.col("known_cents"))
    examples = (
        salted_join(
            tracked.select("product", "pricing", "url"),
            latest_captures,
            "url",
            "product",
        )
        .join(
            rule_prices.select(*KEY_COLUMNS, F.col("cents").alias("rule_cents")),
            KEY_COLUMNS,
            "left",
        )
        .join(
            stored_prices.select(*KEY_COLUMNS, F.col("cents").alias("stored_cents")),
            KEY_COLUMNS,
            "left",
        )
        .withColumn("known_cents", F.coalesce("rule_cents", "stored_cents"))
        .withColumn("held_out", F.col("price_date") >= holdout_start)
        .withColumns(
            {
                "sold_out": label_cents == 0,
                "true_cents": F.when(label_cents > 0, label_cents),
            }
        )
    )
    observations, cues = (
        materialize(_with_site_keys(df, "new"))
        for df in (examples, _extract_page_cues(new_pages))
    )
    cents = F.when(F.isnotnull("notice"), 0).otherwise(F.col("located_cents"))
    return _with_located_prices(
        observations, observations, cues, min_confidence
    ).select(
        *KEY_COLUMNS,
        "pricing",
        "seq",
        "held_out",
        to_amount("known_cents").alias("known_price"),
        to_amount(cents).alias("price"),
    )


def _with_located_prices(
    observations: DataFrame,
    rows_to_score: DataFrame,
    cues: DataFrame,
    min_confidence: float,
) -> DataFrame:
    """Add any stock-out `notice`, plus `best` and `located_cents` for `rows_to_score`."""
    is_accepted = (F.col("best.confidence") >= min_confidence) & F.isnull("notice")
    return (
        observations.join(
            _select_best_amounts(_extract_page_amounts(cues), rows_to_score),
            ["site", *KEY_COLUMNS],
            "left",
        )
        .join(
            _detect_stockout_notices(cues, observations), ["site", *KEY_COLUMNS], "left"
        )
        .withColumn("located_cents", F.when(is_accepted, F.col("best.cents")))
    )


def _union_sites(
    sites: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each site's pages, add site keys and union the results."""
    site_dfs = (
        _with_site_keys(transform(pages), site) for site, pages in sites.items()
    )
    return reduce(DataFrame.unionByName, site_dfs)


def _with_site_keys(df: DataFrame, site: str) -> DataFrame:
    """Add a `site` column and a composite `page` key that is unique across sites."""
    return df.withColumn("site", F.lit(site)).withColumn(
        "page", F.struct("site", "seq")
    )


def _extract_page_cues(pages: DataFrame) -> DataFrame:
    schema = "amounts array<struct<token string, place string, cues string>>, words array<string>"
    return read_markup(pages.select("seq", "html"), read_cues, schema)


def _extract_page_amounts(cues: DataFrame) -> DataFrame:
    """Return `page, number, cents, place, cues` per amount, plus a `context` hash of its cues."""
    return filter_positive(
        cues.select(
            "page", F.posexplode("found.amounts").alias("number", "amount")
        ).select(
            "page",
            "number",
            parse_amount_cents(F.col("amount.token")).alias("cents"),
            "amount.place",
            "amount.cues",
            F.xxhash64("amount.cues").alias("context"),
        )
    )


def _detect_stockout_notices(cues: DataFrame, observations: DataFrame) -> DataFrame:
    """Return a `notice` for each site, day and product whose page has a stock-out keyword.

    A keyword must appear on at least two sold-out URLs, to exclude words from a product's name.
    """
    pages = observations.select(
        "site", *KEY_COLUMNS, "url", "page", "sold_out", "true_cents"
    )
    page_words = salted_join(
        pages, cues.select("page", "found.words"), "page", "product"
    ).withColumn("notice", F.explode("words"))
    sold_out_url = F.when(F.col("sold_out"), F.xxhash64("url"))
    precision = F.count(sold_out_url) / (
        F.count(sold_out_url) + F.count("true_cents") + 0.5
    )
    is_notice = (precision >= _NOTICE_PRECISION) & (
        F.min(sold_out_url) < F.max(sold_out_url)
    )
    notices = materialize(
        page_words.groupBy("notice").agg(is_notice.alias("yes")).filter("yes")
    )
    return (
        join_lookup(
            page_words.select("site", *KEY_COLUMNS, "notice"),
            notices,
            "notice",
            "product",
            "left_semi",
        )
        .groupBy("site", *KEY_COLUMNS)
        .agg(F.min("notice").alias("notice"))
    )


def _select_best_amounts(amounts: DataFrame, rows_to_score: DataFrame) -> DataFrame:
    """Select the highest-confidence amount as `best` for each site, date and product to score.

    Amounts with the same cues and pricing are aggregated into one case weighted by its counts, so
    the model's cost scales with the number of page templates rather than the number of pages.
    """
    candidates = materialize(
        salted_join(
            rows_to_score.select("site", *KEY_COLUMNS, "pricing", "page", "true_cents"),
            amounts.select("page", "number", "cents", "context").distinct(),
            "page",
            spread_by="product",
        ).withColumn("case", F.xxhash64("pricing", "context"))
    )
    is_correct = F.col("cents") == F.col("true_cents")
    cues = F.transform(
        F.split("cues", CUE_SEPARATOR), lambda cue: F.concat_ws(" ", cue, "pricing")
    )
    cases = materialize(
        candidates.groupBy("case", "pricing", "context")
        .agg(
            F.count_if(is_correct).alias("hits"),
            F.count_if(~is_correct).alias("misses"),
        )
        .join(amounts.select("context", "place", "cues").distinct(), "context")
        .withColumn("cues", cues)
    )
    scores = _with_confidence(cases).select("case", "place", "confidence")
    ranking_key = F.struct(
        "confidence", (-F.col("number")).alias("earliness"), "cents", "place"
    )
    scored = join_lookup(candidates, scores, "case", spread_by="product")
    return scored.groupBy("site", *KEY_COLUMNS).agg(F.max(ranking_key).alias("best"))


def _with_confidence(cases: DataFrame) -> DataFrame:
    """Fit the classifier and add the predicted probability that each case's amount is the price."""
    if cases.filter(F.col("hits") > 0).isEmpty():
        return cases.withColumn("confidence", F.lit(0.0))
    non_selector_cues = F.filter(
        "cues", lambda cue: ~cue.startswith(SELECTOR_CUE_PREFIX)
    )
    examples = (
        cases.select(
            "cues", F.posexplode(F.array("misses", "hits")).alias("label", "weight")
        )
        .filter(F.col("weight") > 0)
        .withColumn("cues", F.explode(F.array("cues", non_selector_cues)))
    )
    hashing_tf = HashingTF(
        inputCol="cues", outputCol="features", numFeatures=_NUM_HASH_BUCKETS
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1e-4,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        standardization=False,
    ).fit(hashing_tf.setBinary(True).transform(examples))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise NotConvergedError(
            f"The price locator is not fitted to a tolerance of {_TOLERANCE}"
        )
    scored = model.transform(hashing_tf.transform(cases))
    return scored.withColumn("confidence", vector_to_array("probability")[1])
