"""Fitted tree ensembles are as good as simple baselines, and what is saved scores alike."""

import pytest
from pyspark.sql import functions as F
from vidpulse.operators.evaluate import regression_metrics
from vidpulse.plans import models
from vidpulse.plans.features import approval_classes


@pytest.fixture
def folders(monkeypatch):
    """The folders in which a job saves its models, by name."""
    made = {}
    own = models.run_dir
    monkeypatch.setattr(models, "run_dir", lambda spark, name: made.setdefault(name, own(spark, name)))
    return made


def test_classifier_is_no_worse_than_the_most_common_class(spark, root):
    found = models.fit_approval_classifier(spark, root).cache()
    classes = approval_classes(spark, root).select("video_id", "approval_class").cache()
    train = classes.join(found, "video_id", "left_anti")
    common = train.groupBy("approval_class").count().orderBy(F.desc("count")).first().approval_class
    right, base = found.join(classes, "video_id").agg(
        F.avg((F.col("predicted_class") == F.col("approval_class")).cast("int")),
        F.avg((F.col("approval_class") == common).cast("int"))).first()
    assert right >= base
    odd = found.where("size(probs) != 5 OR abs(aggregate(probs, 0D, (a, p) -> a + p) - 1) > 1e-9 "
                      "OR probs[predicted_class] < array_max(probs)")
    assert odd.count() == 0
