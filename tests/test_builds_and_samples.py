"""Tables under simultaneous builds, and sampling of rows with very many copies."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from loanlens.operators.customers import reapply_episodes
from loanlens.operators.sampling import bernoulli_sample
from loanlens.operators.staging import stage_applications
from loanlens.plans import jobs
from loanlens.sources.inputs import read_credit_app_raw
from loanlens.sources.lake import Lake
from tests.conftest import data_dir


def test_two_builds_at_once_and_an_earlier_reader(spark):
    lake = Lake(spark)
    first = lake.write(spark.range(10), "test", "twice")
    with ThreadPoolExecutor(2) as pool:
        both = list(pool.map(lambda n: lake.write(spark.range(n), "test", "twice"), (20_000, 30_000)))
    assert [df.count() for df in (first, *both)] == [10, 20_000, 30_000]
    assert lake.read("test", "twice").count() in (20_000, 30_000)


def test_an_unfinished_build_is_not_read(spark):
    lake = Lake(spark)
    lake.write(spark.range(10), "test", "stopped")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{lake.path('test', 'stopped')}/build-99999999999999999999-stopped"
    )
    assert lake.read("test", "stopped").count() == 10


def test_every_copy_of_a_row_has_its_own_draw(spark):
    kept = []
    for copies in (9_999, 25_000, 25_001):
        rows = spark.range(copies).select(F.lit("same").alias("status"))
        kept.append(bernoulli_sample(rows, 0.1, seed=7).count())
        assert bernoulli_sample(rows.repartition(5), 0.1, seed=7).count() == kept[-1]
        assert abs(kept[-1] - copies * 0.1) < 5 * (copies * 0.09) ** 0.5
    assert 0 <= kept[2] - kept[1] <= 1  # one more copy changes no other draw


def test_episodes_do_not_depend_on_the_order_of_repeats(spark):
    staged = stage_applications(read_credit_app_raw(spark, data_dir("sf0.001")))
    doubled = staged.union(staged)
    plain = sorted(map(str, reapply_episodes(doubled).collect()))
    assert sorted(map(str, reapply_episodes(doubled.repartition(7, F.rand(3))).collect())) == plain


def test_extract_jobs_store_both_tables(spark):
    valid = jobs.load_raw_from_extracts(spark, data_dir("sf0.001"))
    lake = Lake(spark)
    assert lake.read("raw", "credit_app_raw").count() == valid.count() > 0
    jobs.extract_quarantine_report(spark, data_dir("sf0.001"))
    assert lake.read("raw", "crm_extract_quarantine").count() > 0
