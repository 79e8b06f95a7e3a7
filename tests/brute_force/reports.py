"""Reference implementations of the search and report queries."""

import math
import re
import statistics
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import batched, combinations, pairwise

from tests.brute_force.data import (
    EMOTIONS,
    EPOCH,
    authors,
    coalesce,
    group_by,
    is_english,
    matching_terms,
    search_terms,
    sums,
    words,
)


def bool_search(data):
    def has_any(post, *keywords):
        return not set(keywords).isdisjoint(words(post.text))

    searches = {
        "all": (0, lambda p: True),
        "alarm": (
            0,
            lambda p: is_english(p.lang)
            and has_any(p, "fear", "panic")
            and not has_any(p, "rt"),
        ),
        "weather": (
            0,
            lambda p: has_any(p, "storm", "rain") and not is_english(p.lang),
        ),
        "second_page": (10, lambda p: has_any(p, "day")),
    }
    newest_first = sorted(
        data.stored_posts,
        key=lambda p: (
            p.created_at is None,
            EPOCH - (p.created_at or EPOCH),
            p.post_id,
            p.project,
        ),
    )
    for name, (offset, predicate) in searches.items():
        hits = list(filter(predicate, newest_first))
        for rank, post in enumerate(hits[offset : offset + 10], offset + 1):
            yield name, rank, post.project, post.post_id, len(hits)


def paged_scan(data):
    pages = batched(sorted((post.post_id, post.project) for post in data.english), 1000)
    return [
        (page_no, len(page), *page[0], *page[-1])
        for page_no, page in enumerate(pages, 1)
    ]


def _group_by_project_day(posts):
    dated_posts = (post for post in posts if post.created_at)
    return group_by(dated_posts, lambda post: (post.project, post.created_at.date()))


def daily_emotion_trend(data):
    daily_posts = _group_by_project_day(data.posts)
    for (project, day), posts in daily_posts.items():
        week_posts = [
            p
            for lag in range(7)
            for p in daily_posts.get((project, day - timedelta(lag)), [])
        ]
        for name, score, week_score in zip(EMOTIONS, sums(posts), sums(week_posts)):
            emotion_post_count = sum(post.by_name[name] > 0 for post in posts)
            yield project, day, name, len(
                posts
            ), emotion_post_count, score, week_score / len(week_posts)


def emotion_spike_days(data):
    daily_scores = {
        key: sums(posts) for key, posts in _group_by_project_day(data.posts).items()
    }
    for (project, day), scores in daily_scores.items():
        if day - min(d for p, d in daily_scores if p == project) < timedelta(7):
            continue
        prior_week = [
            daily_scores.get((project, day - timedelta(lag)), [0] * 10)
            for lag in range(1, 8)
        ]
        for name, score, baseline in zip(EMOTIONS, scores, zip(*prior_week)):
            exact_baseline = [Fraction(value) for value in baseline]
            mean = statistics.mean(exact_baseline)
            variance = statistics.pvariance(exact_baseline)
            if score >= 5 and score > mean and (score - mean) ** 2 > 9 * variance:
                yield project, day, name, score, float(mean), math.sqrt(variance)


def archive_monthly_emotions(data):
    def parse_month(row):
        try:
            parsed = datetime.fromisoformat(row.tweet_time or "")
        except ValueError:
            return "unknown"
        is_valid_format = (
            parsed.replace(tzinfo=None).isoformat(" ", "minutes") == row.tweet_time
        )
        return row.tweet_time[:7] if is_valid_format else "unknown"

    english_rows = [
        data.score(r.tweet_text, r)
        for r in data.archived
        if is_english(r.tweet_language)
    ]
    for month, rows in group_by(english_rows, parse_month).items():
        valid_rows = [
            row for row in rows if re.fullmatch("[0-9]{1,9}", row.like_count or "")
        ]
        likes = sum(int(row.like_count) for row in valid_rows)
        weighted_net = (
            sum(int(row.like_count) * row.net for row in valid_rows) / likes
            if likes
            else None
        )
        yield month, len(rows), sum(
            r.is_retweet == "true" for r in rows
        ), likes, weighted_net, *sums(rows)


def emotion_rollup(data):
    def get_rollup_key(post):
        place = post.place or {}
        return post.project, *(
            coalesce(place.get(n), "unknown") for n in ("country_code", "name")
        )

    for level in range(4):
        for key, posts in group_by(
            data.posts, lambda post: get_rollup_key(post)[:level]
        ).items():
            yield level, *key, *["all"] * (3 - level), len(posts), authors(
                posts
            ), *sums(posts)


def dominant_emotion_mix(data):
    post_counts = Counter(post.project for post in data.posts)
    for key, posts in group_by(data.posts, "project dominant polarity").items():
        yield *key, len(posts), sum(post.tied for post in posts), len(
            posts
        ) / post_counts[key[0]]


def hashtag_emotions(data):
    tagged_posts = (
        ((post.project, tag), post)
        for post in data.posts
        for tag in {tag.lower() for tag in post.hashtags or [] if tag}
    )
    for key, group in group_by(tagged_posts, lambda pair: pair[0]).items():
        posts = [post for _, post in group]
        first_seen = min(
            (post.created_at for post in posts if post.created_at), default=None
        )
        yield *key, len(posts), authors(posts), first_seen, *sums(posts)


def track_term_emotions(data):
    by_project = group_by(data.posts, "project")
    for config in data.project_configs:
        terms = search_terms(config.search_terms)
        post_matches = [
            (p, matching_terms(terms, p.text))
            for p in by_project.get(config.project, [])
        ]
        for term in terms:
            posts = [post for post, matches in post_matches if term in matches]
            exclusive_count = sum(matches == [term] for _, matches in post_matches)
            yield config.project, term, len(posts), exclusive_count, *sums(posts)


def emotion_correlation(data):
    for project, posts in group_by(
        (post for post in data.posts if post.hits), "project"
    ).items():
        for a, b in combinations(EMOTIONS, 2):
            xs, ys = [p.by_name[a] for p in posts], [p.by_name[b] for p in posts]
            has_variance = len(set(xs)) > 1 and len(set(ys)) > 1
            cooccurrences = sum(x > 0 and y > 0 for x, y in zip(xs, ys))
            correlation = statistics.correlation(xs, ys) if has_variance else None
            yield project, a, b, len(posts), cooccurrences, correlation


def top_emotion_words(data):
    for project, posts in group_by(data.posts, "project").items():
        term_freq = Counter(word for post in posts for word in post.hits)
        doc_freq = Counter(word for post in posts for word in set(post.hits))
        for index, name in enumerate(EMOTIONS):
            scores = +Counter(
                {word: data.lexicon[word][index] * n for word, n in term_freq.items()}
            )
            for rank, word in enumerate(
                sorted(scores, key=lambda w: (-scores[w], w))[:10], 1
            ):
                share = scores[word] / scores.total()
                yield project, name, rank, word, scores[word], doc_freq[word], share


def top_posts_per_emotion(data):
    for project, posts in group_by(data.english_originals, "project").items():
        for name in EMOTIONS:
            emotion_posts = [post for post in posts if post.by_name[name] > 0]
            emotion_posts.sort(
                key=lambda post: (-post.by_name[name], len(post.terms), post.post_id)
            )
            for rank, p in enumerate(emotion_posts[:5], 1):
                yield project, name, rank, p.post_id, p.by_name[name], len(
                    p.terms
                ), p.text


def author_emotion_profile(data):
    for author, posts in group_by(data.distinct_posts, "author_id").items():
        if author is not None:
            timeline = sorted(
                (p.created_at, p.post_id, p.net) for p in posts if p.created_at
            )
            polarity_flips = sum(
                a * b < 0 for a, b in pairwise(net for *_, net in timeline if net)
            )
            time_range = (timeline[0][0], timeline[-1][0]) if timeline else (None, None)
            yield author, len(posts), *time_range, polarity_flips, *sums(posts)


def _get_parent_posts(data):
    """Map each (project, post_id) to its parent post, or None if no parent is stored."""
    posts_by_key = {(post.project, post.post_id): post for post in data.posts}
    return {
        key: posts_by_key.get((post.project, post.reply_to_id))
        for key, post in posts_by_key.items()
    }


def reply_emotion_transitions(data):
    parents = _get_parent_posts(data)
    transitions = Counter()
    totals = Counter()
    for post in data.posts:
        parent = parents[post.project, post.post_id]
        if parent and parent is not post:
            transitions[post.project, parent.dominant, post.dominant] += 1
            totals[post.project, parent.dominant] += 1
    return [
        (*key, count, count / totals[key[:2]]) for key, count in transitions.items()
    ]


def repost_reach_by_emotion(data):
    repost_counts = Counter((post.project, post.repost_of_id) for post in data.posts)
    originals = (post for post in data.posts if post.repost_of_id is None)
    for key, posts in group_by(originals, "project dominant").items():
        reach = Counter(
            {post.post_id: repost_counts[post.project, post.post_id] for post in posts}
        )
        top_id = min(reach, key=lambda post_id: (-reach[post_id], post_id))
        total = reach.total()
        yield *key, len(posts), len(+reach), total, total / len(posts), reach[
            top_id
        ], top_id


def thread_emotions(data):
    parents, members = _get_parent_posts(data), []
    for post in data.posts:
        root, visited = post, set()
        while parents[root.project, root.post_id] and root.post_id not in visited:
            visited.add(root.post_id)
            root = parents[root.project, root.post_id]
        if root.post_id not in visited:
            members.append(((root.project, root.post_id), root.net, len(visited), post))
    for key, thread in group_by(members, lambda member: member[0]).items():
        _, root_nets, depths, posts = zip(*thread)
        if len(posts) >= 2:
            yield *key, len(posts), max(depths), authors(posts), root_nets[0], *sums(
                posts
            )


def _get_labelled_rows(data):
    return [row for row in data.modelled if row.topic is not None]


def topic_emotion_profile(data):
    overall_means = [
        total / max(len(_get_labelled_rows(data)), 1)
        for total in sums(_get_labelled_rows(data))
    ]
    for topic, rows in group_by(_get_labelled_rows(data), "topic").items():
        weighted_rows = [row for row in rows if 0 < (row.topic_weight or 0) < math.inf]
        weights = [row.topic_weight for row in weighted_rows]
        for name, score, baseline in zip(EMOTIONS, sums(rows), overall_means):
            values = [row.by_name[name] for row in weighted_rows]
            mean = statistics.fmean(values, weights) if weighted_rows else None
            yield topic, name, len(rows), score, mean, (
                score / len(rows) / baseline if baseline else None
            )


def topic_daily_emotions(data):
    topics = {
        row.tweetid: row.topic
        for row in sorted(_get_labelled_rows(data), key=lambda row: row.x)
    }
    for key, day_posts in _group_by_project_day(
        post for post in data.posts if post.post_id in topics
    ).items():
        for topic, posts in group_by(
            day_posts, lambda post: topics[post.post_id]
        ).items():
            yield *key, topic, len(posts), len(posts) / len(day_posts), *sums(posts)


def topic_significant_terms(data):
    documents = _get_labelled_rows(data)
    doc_freq = Counter(term for row in documents for term in set(row.terms))
    for topic, rows in group_by(documents, "topic").items():
        candidates = []
        for term, count in Counter(
            term for row in rows for term in set(row.terms)
        ).items():
            fg_rate = Fraction(count, len(rows))
            bg_rate = Fraction(doc_freq[term], len(documents))
            if count >= 3 and fg_rate > bg_rate:
                candidates.append(
                    (-(fg_rate - bg_rate) * fg_rate / bg_rate, term, count)
                )
        for rank, (negated_score, term, count) in enumerate(sorted(candidates)[:10], 1):
            yield topic, rank, term, count, doc_freq[term], float(-negated_score)


def emotion_shift_words(data):
    def compute_word_rates(posts):
        counts = Counter(word for post in posts for word in post.hits)
        return Counter(
            {word: Fraction(count, len(posts)) for word, count in counts.items()}
        )

    archive = [
        data.score(r.tweet_text) for r in data.archived if is_english(r.tweet_language)
    ]
    baseline_rates = compute_word_rates(archive)
    for project, posts in group_by(data.english if archive else [], "project").items():
        current_rates = compute_word_rates(posts)
        for index, emotion in enumerate(EMOTIONS):
            associations = {
                word: data.lexicon[word][index]
                for word in current_rates | baseline_rates
            }
            scores = {
                word: (v * current_rates[word], v * baseline_rates[word])
                for word, v in associations.items()
            }
            rows = [
                (word, current, baseline, current - baseline)
                for word, (current, baseline) in scores.items()
            ]
            ranked = sorted(
                (row for row in rows if row[3]), key=lambda row: (-abs(row[3]), row[0])
            )
            total_shift = sum(row[3] for row in ranked)
            for rank, (word, *metrics) in enumerate(ranked[:20], 1):
                yield project, emotion, rank, word, *map(float, [*metrics, total_shift])
