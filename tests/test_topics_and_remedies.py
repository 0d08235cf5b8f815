"""Laws of the post topics and of the comparison of remedies for imbalance."""

from collections import Counter

import numpy as np
import pytest

from ecotable.plans import posts


def test_topics(spark, sf01, tmp_path):
    topic = {r["tweet_id"]: (r["topic"], r["distance"]) for r in posts.post_topics(spark, sf01, str(tmp_path)).collect()}
    known = posts.document_embedding(spark, sf01).where("n_known > 0").collect()
    assert set(topic) == {r["tweet_id"] for r in known}
    vectors = np.array([r["embedding"] for r in known])
    own = np.array([topic[r["tweet_id"]][0] for r in known])
    centres = np.array([vectors[own == t].mean(axis=0) for t in range(4)])
    distances = np.linalg.norm(vectors[:, None] - centres, axis=2)
    assert distances[np.arange(len(own)), own] == pytest.approx([topic[r["tweet_id"]][1] for r in known])
    assert np.mean(distances.min(axis=1) < distances[np.arange(len(own)), own] - 1e-9) <= 0.01
    sizes = Counter(own.tolist())
    assert [sizes[t] for t in range(4)] == sorted(sizes.values(), reverse=True)
    words = Counter(r["topic"] for r in spark.read.parquet(f"{tmp_path}/topic_words").collect())
    assert words == {t: 20 for t in range(4)}
