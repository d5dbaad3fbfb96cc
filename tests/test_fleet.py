"""The weekly run as a whole: each step works on what the one before has written."""

from shotlens.plans import fleet
from shotlens.sources.tables import read_table


def test_weekly_run_learns_from_its_own_labels(spark, sf_dir, tmp_path):
    out = str(tmp_path)
    steps = fleet.fleet_weekly_learning(spark, sf_dir, out_dir=out).toPandas()
    assert set(steps.step) == {"product_rank", "feature_stats", "route", "labels", "one_class", "autoencoder", "distillation", "rating"}
    labels = read_table(spark, out, "labelled_shots").toPandas()
    assert len(labels) == steps[steps.step == "labels"].rows.sum() and labels.Class.sum() > 0
    known = labels[labels.Machine_Name.isin(["6", ""])].groupby(["factory", "Machine_Name"]).size()
    stored = spark.read.parquet(f"{out}/models/one_class").toPandas()
    assert {(r.factory, "" if r.machine == "25" else r.machine): r.train_rows for r in stored.itertuples()} == known.to_dict()
    ratings = spark.read.parquet(f"{out}/rating/ratings").toPandas()
    assert (ratings.groupby("factory").family.nunique() == 8).all() and len(ratings) == steps[steps.step == "rating"].rows.sum()
    assert spark.read.parquet(f"{out}/models/replica").filter("model_name = 'kd_student'").count() == steps[steps.step == "distillation"].rows.sum()
