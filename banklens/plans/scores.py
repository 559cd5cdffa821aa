"""Customer scores: recency, frequency and amount on a scale of five, and a forecast of each
customer's amount in the next months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.functions.parsing import real_date
from banklens.operators.ranks import sum_before
from banklens.session import ensure_checkpoint_dir

#: Exact type for summing amounts, so that no result depends on the order of the lines.
EXACT = "decimal(38,8)"
FEATURES = ["last_days", "days_before", "all_days", "pace", "lines"]


def exact_amount(col: str = "transaction_amount") -> Column:
    return F.col(col).try_cast("decimal(28,8)")


def customer_rfm_scores(txn: DataFrame) -> DataFrame:
    """Recency, frequency and amount of every customer, each with a score from 1 to 5.

    A score is 1 + floor(5 * w / n), where w of the n customers have a strictly worse value; equal
    values get equal scores.  Customers are counted for each distinct value, and the counts are
    summed in order, so no task receives all customers.  Days count from the latest date in the feed; a
    customer without a real date is worst in recency."""
    ensure_checkpoint_dir(txn.sparkSession)
    day = real_date("transaction_date")
    found = (txn.where("customer_id IS NOT NULL").groupBy("customer_id")
                .agg(F.max(day).alias("latest"), F.count("transaction_id").alias("frequency"),
                     F.round(F.coalesce(F.sum(exact_amount()), F.lit(0)), 2).cast("double").alias("monetary"))
                .checkpoint(eager=True))
    customers, last = found.count(), txn.agg(F.max(day)).first()[0]
    found = found.withColumn("recency_days", F.datediff(F.lit(last).cast("date"), "latest"))
    # higher is better in all three
    worth = [F.coalesce(-F.col("recency_days").cast("double"), F.lit(float("-inf"))), F.col("frequency").cast("double"), F.col("monetary")]
    values = found.select("customer_id", F.posexplode(F.array(*worth)).alias("measure", "worth"))
    counts = values.groupBy("measure", "worth").agg(F.count(F.lit(1)).alias("customers"))
    ranked = sum_before(counts, ["measure", "worth"], "customers")
    # the measures before this one count every customer once
    score = (1 + F.floor(5 * (F.col("before") - F.col("measure") * customers) / F.lit(max(customers, 1)))).cast("int")
    scored = values.join(ranked.select("measure", "worth", score.alias("score")), ["measure", "worth"])
    names = ["recency_score", "frequency_score", "monetary_score"]
    wide = scored.groupBy("customer_id").agg(*[F.max(F.when(F.col("measure") == i, F.col("score"))).alias(n) for i, n in enumerate(names)])
    return found.join(wide, "customer_id").select("customer_id", "recency_days", "frequency", "monetary", *names)


def _history(days: DataFrame, end: dt.date, horizon: int) -> DataFrame:
    """What is known of each customer on ``end``, and the amount of the ``horizon`` days after it."""
    age = F.datediff(F.lit(end), "day")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("double")
    known = days.groupBy("customer_id").agg(
        total((age >= 0) & (age < horizon)).alias("last_days"), total((age >= horizon) & (age < 2 * horizon)).alias("days_before"),
        total(age >= 0).alias("all_days"), F.sum(F.when((age >= 0) & (age < horizon), F.col("lines")).otherwise(0)).cast("double").alias("lines"),
        F.max(F.when(age >= 0, age)).alias("since"), total((age < 0) & (age >= -horizon)).alias("actual_amount"))
    return known.where("since IS NOT NULL").withColumn("pace", F.col("all_days") * horizon / F.greatest(F.col("since") + 1, F.lit(horizon)))


def customer_value_forecast(txn: DataFrame, horizon: int = 90) -> DataFrame:
    """Forecast the amount of each customer in the last ``horizon`` days of the feed from the time before.

    The forecast is a linear regression on the customer's recent and earlier amounts.  It is learned one
    ``horizon`` earlier, where the outcome is already known at the cutoff, so no line after the cutoff is used;
    if the feed doesn't reach back that far, a customer's usual amount per ``horizon`` is the forecast.
    ``actual_amount`` is what the customer then came to, for checking the forecast."""
    ensure_checkpoint_dir(txn.sparkSession)
    lines = txn.where("customer_id IS NOT NULL").select("customer_id", real_date("transaction_date").alias("day"), exact_amount().alias("amount"))
    days = lines.where("day IS NOT NULL").groupBy("customer_id", "day").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)
    last = days.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    cutoff = last - dt.timedelta(days=horizon)
    now, past = _history(days, cutoff, horizon), _history(days, cutoff - dt.timedelta(days=horizon), horizon)
    if past.limit(1).count():
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LinearRegression(labelCol="actual_amount", regParam=1e-3, solver="normal").fit(vector.transform(past))
        weights = [float(w) for w in model.coefficients]
        guess = sum((F.col(f) * w for f, w in zip(FEATURES, weights)), F.lit(float(model.intercept)))
    else:
        guess = F.col("pace")
    return now.select("customer_id", F.greatest(guess, F.lit(0.0)).alias("predicted_amount"), "actual_amount")
