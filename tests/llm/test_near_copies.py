from recurra.llm import near_copies
from recurra.llm.links import components
from tests.llm.corpus import SCHEMA, made_up_documents, split_words


def plain_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in split_words(text)]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    for seed in (3, 4):
        docs, texts = made_up_documents(spark, seed)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
        assert found == plain_groups(texts)


def test_chains_and_crowds(spark):
    word = lambda k: f"w{k}"
    chain = {i: " ".join(word(k) for k in range(6 * i, 6 * i + 100)) for i in range(1, 8)}  # only neighbours link
    crowd = {100 + i: " ".join(word(1000 + k) if k != 4 * i else "odd" + str(i) for k in range(160)) for i in range(40)}
    texts = chain | crowd
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == plain_groups(texts)
    kept = near_copies.one_of_each_group(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {i for i, (_, c) in found.items() if i == c}


def test_long_chain_of_links(spark):
    rows = components(spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


def test_empty_table(spark):
    assert near_copies.near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
