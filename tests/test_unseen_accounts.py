"""The classifier judged on accounts kept out of its training."""

import random

from postsift.plans import unseen_accounts

SCHEMA = "account string, tweet string, label int"


def test_accounts_stay_whole_and_are_judged_by_others(spark, tmp_path):
    # The posts are made up for the test.
    rng = random.Random(3)
    words = {1: ["kedi", "köpek", "ev", "yol"], 0: ["haber", "son", "dakika", "ev"]}
    rows = [(f"{label}-{rng.randrange(20)}", " ".join(rng.choices(words[label], k=6)), label) for label in (0, 1) for _ in range(300)]
    rows += [(None, "ev yol", 1), (None, "ev", 0), ("both", "kedi", 1), ("both", "haber", 0)]
    examples = spark.createDataFrame(rows, SCHEMA)
    got = unseen_accounts.judge_by_account(examples, str(tmp_path / "a")).orderBy("fold").collect()
    assert [r.fold for r in got] == [0, 1, 2, 3, 4]
    assert sum(r.accounts for r in got) == len({r[0] for r in rows})
    assert sum(r.flagged_rows for r in got) == 302 and sum(r.verified_rows for r in got) == 302
    assert all(r.auc > 0.95 for r in got if r.flagged_rows and r.verified_rows)
    again = unseen_accounts.judge_by_account(examples.repartition(5), str(tmp_path / "b")).orderBy("fold").collect()
    assert [r[:4] for r in got] == [r[:4] for r in again]


def test_folds_without_a_class_have_no_area(spark, tmp_path):
    one = spark.createDataFrame([("a", "x", 1), ("a", "y", 0)], SCHEMA)
    rows = unseen_accounts.judge_by_account(one, str(tmp_path / "one")).collect()
    assert len(rows) == 5 and all(r.auc is None for r in rows) and sum(r.accounts for r in rows) == 1
    rows = unseen_accounts.judge_by_account(one.limit(0), str(tmp_path / "none")).collect()
    assert len(rows) == 5 and all(r[1:] == (0, 0, 0, None) for r in rows)


def test_examples_equal_the_training_candidates(spark, sf_dir):
    from postsift.plans.training import candidates
    from postsift.sources import tables

    examples = unseen_accounts.account_examples(tables.flagged_posts(spark, sf_dir), tables.archive_posts(spark, sf_dir))
    ours = examples.select("tweet", "label")
    assert ours.exceptAll(candidates(spark, sf_dir)).isEmpty() and candidates(spark, sf_dir).exceptAll(ours).isEmpty()
