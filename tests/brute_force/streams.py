"""Expected output of the streaming jobs after all input has been processed."""

import re
from collections import Counter
from datetime import timedelta

from tests.brute_force.data import (
    EPOCH,
    coalesce,
    get_nested,
    group_by,
    json_object,
    matching_terms,
    scalar,
    search_terms,
    sums,
)

HOUR = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)


def get_latest_messages(data):
    return {(m.project, coalesce(m.id, "0")): m for m in data.messages}


def online_classify(data):
    return [
        (*key, m.text or "", *m.scores) for key, m in get_latest_messages(data).items()
    ]


def online_raw_load(data):
    store = {
        (p.project, str(p.post_id)): (False, p.text, p.lang) for p in data.stored_posts
    }
    for message in data.identified:
        store.setdefault(
            (message.project, message.id), (True, message.text, message.lang)
        )
    return [(*key, *document) for key, document in store.items()]


def _extract_hashtags(body):
    """Return the hashtag texts, replacing non-string values with None."""
    hashtags = get_nested(body, "entities", "hashtags")
    if not isinstance(hashtags, list):
        return None
    return [
        text if type(text := get_nested(item, "text")) is str else None
        for item in hashtags
    ]


def raw_store_posts(data):
    def parse_id(body, *path):
        text = scalar(body, *path) or ""
        return (
            int(text)
            if re.fullmatch("0|-?[1-9][0-9]*", text) and int(text) < 2**63
            else None
        )

    posts = {
        (post.post_id, post.project): vars(post).values() for post in data.stored_posts
    }
    for m in data.identified:
        hashtags = _extract_hashtags(m.body)
        key = parse_id(m.body, "id"), m.project
        author = parse_id(m.body, "user", "id"), scalar(m.body, "user", "screen_name")
        parent_id = parse_id(m.body, "in_reply_to_status_id")
        retweet = (
            parse_id(m.body, "retweeted_status", *path)
            for path in (["id"], ["user", "id"])
        )
        place = {
            name: scalar(m.body, "place", name) for name in ("country_code", "name")
        }
        place = place if isinstance(m.body.get("place"), dict) else None
        fields = (
            m.event_time,
            m.lang,
            m.text,
            *author,
            parent_id,
            *retweet,
            hashtags,
            place,
        )
        posts.setdefault(key, (*key, *fields))
    return [post for (post_id, _), post in posts.items() if post_id is not None]


def apply_delete_notices(data):
    stored = {row[:2] for row in online_raw_load(data)}
    candidates = {
        (m.project, scalar(m.body, "delete", "status", "id")) for m in data.messages
    }
    deletes = {key for key in candidates if key[1] is not None}
    key_sets = stored, deletes, stored & deletes, deletes - stored, stored - deletes
    counts = [Counter(project for project, _ in keys) for keys in key_sets]
    return [
        (project, *(count[project] for count in counts))
        for project in counts[0] | counts[1]
    ]


def parse_feed_posts(data):
    """Yield (row, id, text) for each post in the provider feed, in arrival order."""
    for row in sorted(
        data.provider_feed, key=lambda row: (row.received_at, row.seq_no)
    ):
        body = json_object(row.body)
        if type(get_nested(body, "text")) is str:
            yield row, scalar(body, "id"), body["text"]


def published(data):
    terms = {
        config.project: search_terms(config.search_terms)
        for config in data.project_configs
    }
    all_terms = set().union(*terms.values())
    for row, post_id, text in parse_feed_posts(data):
        matched_terms = matching_terms(all_terms, text)
        for project in terms:
            if not terms[project].isdisjoint(matched_terms):
                yield project, row, post_id, text


def publish_tracked_messages(data):
    return [
        (f"tweets_{project}", row.seq_no, row.body)
        for project, row, *_ in published(data)
    ]


def publish_test_batch(data):
    for matches in group_by(published(data), lambda match: match[0]).values():
        for position, (project, row, *_) in enumerate(matches[:10], 1):
            yield project, position, row.seq_no, row.body


def online_end_to_end(data):
    raw, latest = {}, {}
    for project, _, post_id, text in published(data):
        raw.setdefault((project, post_id), text)
        latest[project, coalesce(post_id, "0")] = text
    return [
        (*key, raw.get(key), text, *data.score(text).scores)
        for key, text in latest.items()
    ]


def _get_unique_on_time_messages(data):
    timestamped = (message for message in data.identified if message.event_time)
    on_time = (m for m in timestamped if abs(m.appended_at - m.event_time) <= 2 * HOUR)
    return [messages[0] for messages in group_by(on_time, "project id").values()]


def _floor_timestamp(timestamp, interval=HOUR):
    return timestamp - (timestamp - EPOCH) % interval


def _group_by_project_hour(data):
    return group_by(
        _get_unique_on_time_messages(data),
        lambda post: (post.project, _floor_timestamp(post.event_time)),
    )


def stream_hourly_emotions(data):
    for key, posts in _group_by_project_hour(data).items():
        yield *key, len(posts), sum(bool(post.hits) for post in posts), *sums(posts)


def stream_negativity_alerts(data):
    windowed_posts = (
        (
            (
                post.project,
                _floor_timestamp(post.event_time, HOUR / 4) - slide * HOUR / 4,
            ),
            post,
        )
        for post in _get_unique_on_time_messages(data)
        for slide in range(4)
    )
    for key, window in group_by(windowed_posts, lambda item: item[0]).items():
        posts = [post for _, post in window]
        negative_count = sum(post.net < 0 for post in posts)
        if len(posts) >= 3 and negative_count > len(posts) / 2:
            totals = (
                sum(p.by_name[name] for p in posts)
                for name in ("anger", "fear", "sadness")
            )
            yield *key, len(posts), negative_count, *totals


def stream_trending_hashtags(data):
    def get_tags(post):
        return {text.lower() for text in _extract_hashtags(post.body) or [] if text}

    by_hour = _group_by_project_hour(data)
    counts = {
        key: Counter(t for p in posts for t in get_tags(p))
        for key, posts in by_hour.items()
    }
    for (project, hour), current in counts.items():
        previous = counts.get((project, hour - HOUR), Counter())
        for rank, tag in enumerate(
            sorted(current, key=lambda tag: (-current[tag], tag))[:3], 1
        ):
            net = sum(
                post.net for post in by_hour[project, hour] if tag in get_tags(post)
            )
            yield project, hour, rank, tag, current[tag], previous[tag], net


def stream_author_sessions(data):
    with_author = (
        post
        for post in _get_unique_on_time_messages(data)
        if post.author_id is not None
    )
    for key, posts in group_by(with_author, "project author_id").items():
        sessions = []
        for post in sorted(posts, key=lambda post: (post.event_time, post.id)):
            if not sessions or post.event_time - sessions[-1][-1].event_time > HOUR / 2:
                sessions.append([])
            sessions[-1].append(post)
        for session in sessions:
            first = session[0]
            last = session[-1]
            net = sum(post.net for post in session)
            yield *key, first.event_time, last.event_time, len(
                session
            ), net, first.net, last.net


def stream_reply_pairs(data):
    posts_by_key = {
        (post.project, post.id): post for post in _get_unique_on_time_messages(data)
    }
    for reply in posts_by_key.values():
        parent = posts_by_key.get(
            (reply.project, scalar(reply.body, "in_reply_to_status_id"))
        )
        if parent and parent is not reply:
            delay_ms = (reply.event_time - parent.event_time) // MILLISECOND
            if 0 <= delay_ms <= 3_600_000:
                yield reply.project, reply.id, parent.id, delay_ms, parent.dominant, reply.dominant


def stream_project_totals(data):
    for project, messages in group_by(data.identified, "project").items():
        latest = {message.id: message for message in messages}
        yield project, len(messages), len(latest), *sums(latest.values())


def stream_ingest_health(data):
    first_seen = {
        key: records[0] for key, records in group_by(data.records, "project id").items()
    }
    for key, records in group_by(
        data.records, lambda r: (r.project, _floor_timestamp(r.appended_at))
    ).items():
        posts = [record for record in records if record.id is not None]
        invalid = sum(bool(record.reason) for record in records)
        duplicates = sum(
            first_seen[post.project, post.id] is not post for post in posts
        )
        delays = [
            post.appended_at - post.event_time for post in posts if post.event_time
        ]
        late = sum(delay > 2 * HOUR for delay in delays)
        max_delay_ms = max(delays) // MILLISECOND if delays else None
        yield *key, len(records), invalid, len(records) - invalid - len(
            posts
        ), duplicates, late, max_delay_ms


def message_outcomes(data):
    """Yield (project, seq_no, tweet_id, raw outcome, emotion outcome, net) per published message."""
    messages = list(published(data))
    first = {(project, post_id): row for project, row, post_id, _ in reversed(messages)}
    latest = {
        (project, coalesce(post_id, "0")): row for project, row, post_id, _ in messages
    }
    for project, row, post_id, text in messages:
        raw_outcome = "inserted" if first[project, post_id] is row else "refused"
        is_latest = latest[project, coalesce(post_id, "0")] is row
        emotion_result = (
            ("kept", data.score(text).net) if is_latest else ("replaced", None)
        )
        raw_outcome = "no_id" if post_id is None else raw_outcome
        yield project, row.seq_no, coalesce(post_id, "0"), raw_outcome, *emotion_result
