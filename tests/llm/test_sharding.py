import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, length, lit

from overbank.llm import jobs
from overbank.llm.sharding import partition_graph, shard_rows
from tests.llm.support import row_multiset, documents, edge_case_documents, random_text
from tests.support import create_df, read_input_rows, collect_sorted_tuples


def collect_sharded_rows(docs_df, shard_count):
    return shard_rows(
        docs_df, length("text"), col("text"), [col("doc_id")], shard_count, max_steps=3
    ).collect()


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in members] == list(range(len(members)))
        for members in shards.values()
    )
    return shards


def test_partition_graph_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(4)
    edges = [
        (node, node - node % 10 + rng.randrange(10))
        for node in range(1200)
        for _ in range(3)
    ]
    invalid_edges = [(1, None), (None, None), (2, 99_999)]
    nodes_df = spark.range(1200).select(col("id").alias("node"), lit(5).alias("size"))
    assignments_df = partition_graph(
        nodes_df,
        create_df(spark, "node bigint, neighbour bigint", edges + invalid_edges),
        4,
        max_steps=4,
    )
    shard_by_node = dict(collect_sorted_tuples(assignments_df, "node", "shard"))
    assert len(shard_by_node) == assignments_df.count() == 1200
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.25 * len(
        edges
    )
    assert Counter(shard_by_node.values()) == dict.fromkeys(range(4), 300)


def test_oversized_group_fills_one_shard_and_is_split(spark, many_partitions):
    rows = [
        (doc_id, random_text(doc_id if doc_id % 3 else 0, 20)) for doc_id in range(1500)
    ]
    shards = group_by_shard(collect_sharded_rows(documents(spark, rows), 8))
    shard_sizes = [sum(row.size for row in members) for members in shards.values()]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.03 * min(shard_sizes)
    assert (
        max(
            sum(row.row.doc_id % 3 == 0 for row in members) / len(members)
            for members in shards.values()
        )
        > 0.95
    )
    assert all(
        members == sorted(members, key=lambda row: row.row.doc_id)
        for members in shards.values()
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, edge_case_documents())
    rows = collect_sharded_rows(docs_df, 3)
    assert group_by_shard(rows).keys() <= {0, 1, 2}
    assert Counter(tuple(row.row) for row in rows) == row_multiset(docs_df)
    assert len({row.shard for row in rows if row.row.text == random_text(906, 40)}) == 1
    assert collect_sharded_rows(documents(spark, []), 3) == []


def test_sharding_job_balances_bytes_and_colocates_duplicate_texts(spark, corpus_dir):
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_input_rows(corpus_dir, "documents")
    }
    rows = jobs.report_shard_assignment(spark, corpus_dir).collect()
    actual = [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_texts.items()
    ]
    assert Counter(actual) == Counter(expected)
    shard_sizes = {
        shard: sum(row.size for row in members)
        for shard, members in group_by_shard(rows).items()
    }
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.05 * min(shard_sizes.values())
    assert len({(encoded_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded_texts.values())
    )
