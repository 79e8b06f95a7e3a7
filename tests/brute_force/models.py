"""Reference implementations of the deterministic iterative models."""

from collections import Counter, defaultdict
from statistics import fmean

from tests.brute_force.data import EMOTIONS


def author_influence_rank(data):
    for polarity in ("negative", "positive"):
        edges = Counter(
            (post.author_id, post.repost_author_id)
            for post in data.distinct_posts
            if post.polarity == polarity
            and len({post.author_id, post.repost_author_id} - {None}) == 2
        )
        out_weights, in_weights = Counter(), Counter()
        for (source, target), weight in edges.items():
            out_weights[source] += weight
            in_weights[target] += weight
        nodes = {*out_weights, *in_weights}
        ranks = {node: 1 / len(nodes) for node in nodes}
        for _ in range(20):
            dangling_mass = sum(
                ranks[node] for node in nodes if node not in out_weights
            )
            contributions = {node: dangling_mass / len(nodes) for node in nodes}
            for (source, target), weight in edges.items():
                contributions[target] += ranks[source] * weight / out_weights[source]
            ranks = {
                node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
            }
        yield from ((polarity, node, in_weights[node], ranks[node]) for node in nodes)


def lexicon_propagation(data):
    pos_index = EMOTIONS.index("positive")
    neg_index = EMOTIONS.index("negative")
    seed_scores = {
        word: values[pos_index] - values[neg_index]
        for word, values in data.lexicon.items()
    }
    post_terms = [set(post.terms) for post in data.english_originals if post.terms]
    scores = seed_scores
    for _ in range(10):
        means_by_term = defaultdict(list)
        for terms in post_terms:
            post_mean = fmean(scores.get(term, 0) for term in terms)
            for term in terms:
                means_by_term[term].append(post_mean)
        scores = {
            term: fmean(means) for term, means in means_by_term.items()
        } | seed_scores
    return [
        (t, len(m), scores[t])
        for t, m in means_by_term.items()
        if t not in seed_scores and len(m) >= 5
    ]
