import random

from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe, get_task_slots
from tablemill.llm.components import connected_components
from tablemill.llm.documents import sample_training_documents
from tablemill.llm.groups import with_global_row_index, with_group_aggregates
from tests.llm.samples import reference_connected_components, documents


def test_group_aggregates_spread_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(3000).selectExpr("id", "if(id < 2000, NULL, id) AS key")
    result_df = with_group_aggregates(
        skewed_df, "key", ["id"], F.count("*").alias("size")
    )
    actual = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert {row.id: row.size for row in actual} == {
        n: 2000 if n < 2000 else 1 for n in range(3000)
    }
    assert len({row.task for row in actual if row.key is None}) >= min(
        3, get_task_slots(spark)
    )


def test_global_row_index_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(500).selectExpr("id * 7919 % 500 AS value")
    assert all(
        row.place == row.value for row in with_global_row_index(df, "value").collect()
    )
    assert with_global_row_index(df.limit(0), "value").count() == 0


def test_connected_components_match_union_find(spark):
    rng = random.Random(1)
    chain_nodes = rng.sample(range(1000, 1040), 40)
    star_edges = [(2100, leaf) for leaf in range(2000, 2200)]
    random_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges,
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, (None, 3), (None, None)], "x long, y long"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = sorted(map(tuple, connected_components(edges_df).collect()))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_training_samples_are_bounded_reproducible_and_prefer_labeled_rows(spark):
    docs = documents(spark, [(n, f"text {n}") for n in (*range(50), 1, 1, None)])
    label_rows = [
        *((n, n % 2) for n in range(8)),
        (0, 1),
        (20, None),
        (21, 7),
        (None, 1),
        (99, 1),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id long, label int")

    def collect_sample(df, size, **options):
        return sorted(
            sample_training_documents(
                df, labels_df, size, "doc_id", "text", **options
            ).collect()
        )

    assert {row.text: row.label for row in collect_sample(docs, 100)} == {
        f"text {n}": int(n % 2 or n == 0) for n in range(8)
    }
    padded_sample = collect_sample(docs, 12, fill_up=True)
    assert (
        len(padded_sample) == 12
        and sum(row.label is not None for row in padded_sample) == 8
    )
    assert padded_sample == collect_sample(docs.repartition(5), 12, fill_up=True)
