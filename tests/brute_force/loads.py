"""Reference implementations of batch loads, rescoring and topic inspection."""

import json
import math
from collections import Counter

from tests.brute_force import streams, uploads
from tests.brute_force.data import (
    EMOTIONS,
    MISSING_VALUES,
    JsonNumber,
    coalesce,
    group_by,
    is_english,
    matching_terms,
    scalar,
    search_terms,
)

JSON_TYPES = {
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}

landing_file_audit = uploads.landing_file_audit
project_job_plan = uploads.project_job_plan


class AnyJsonOf:
    """Matcher that compares equal to any JSON string that parses to the given value."""

    def __init__(self, value):
        self.value = value

    def __eq__(self, text):
        return isinstance(text, str) and json.loads(text) == self.value


def message_fields(data):
    for m in data.messages:
        fields = (
            coalesce(m.id, "0"),
            m.id is not None,
            m.text or "",
            m.lang,
            m.author_id,
        )
        yield m.project, m.partition_no, m.offset_no, *fields, m.event_time


def message_members(data):
    for m in data.messages:
        parsed_payload = json.loads(m.payload)
        for name, value in m.body.items():
            nested = (
                AnyJsonOf(parsed_payload[name])
                if isinstance(value, dict | list)
                else None
            )
            json_type = JSON_TYPES[type(value)]
            yield m.project, m.partition_no, m.offset_no, name, json_type, scalar(
                value
            ), nested


def bad_message_quarantine(data):
    for r in data.records:
        if r.reason:
            yield r.topic, r.partition_no, r.offset_no, r.reason, len(r.payload or b"")


def _flatten_fields(value, path):
    json_type = JSON_TYPES[type(value)]
    if json_type == "number":
        json_type = "integer" if value.lstrip("-").isdigit() else "float"
    yield path, json_type
    for name, child in value.items() if json_type == "object" else ():
        yield from _flatten_fields(child, f"{path}.{name}")
    for child in value if json_type == "array" else ():
        yield from _flatten_fields(child, f"{path}[]")


def message_schema_discovery(data):
    for project, messages in group_by(data.messages, "project").items():
        counts = Counter()
        for message in messages:
            counts.update(
                {
                    f
                    for name, value in message.body.items()
                    for f in _flatten_fields(value, name)
                }
            )
        path_count = len({path for path, _ in counts})
        yield from (
            (project, *field, count, path_count) for field, count in counts.items()
        )


def broker_sample(data):
    for key, records in group_by(data.broker_records, "topic partition_no").items():
        payloads = {record.offset_no: record.payload for record in records}
        for offset in sorted(payloads)[:2]:
            try:
                yield *key, offset, payloads[offset].decode()
            except (AttributeError, UnicodeDecodeError):
                yield *key, offset, None


def _row_values(row):
    return tuple(vars(row).values())[1:]


def archive_first_rows(data):
    rows = data.archive[:100]
    return [
        (r.row_no, r.tweetid, r.tweet_language, r.tweet_text, r.tweet_time)
        for r in rows
    ]


def archive_bulk_load(data):
    return map(_row_values, data.archived)


def archive_insert_rejects(data):
    for tweet_id, (first, *duplicates) in group_by(data.archive, "tweetid").items():
        if tweet_id is None:
            yield from (
                (row.row_no, None, "no_id", None) for row in (first, *duplicates)
            )
            continue
        for row in duplicates:
            reason = "repeat" if _row_values(row) == _row_values(first) else "conflict"
            yield row.row_no, tweet_id, reason, first.row_no


def topic_static_load(data):
    for row in data.modelled:
        weight = None if math.isnan(row.topic_weight or 0) else row.topic_weight
        yield row.x, row.tweetid, row.tweet_text, row.topic, weight


def batch_rescore_english(data):
    return [
        (p.project, p.post_id, p.text, "online", *p.scores)
        for p in data.english
        if p.hits
    ]


def collect_sources_rescore(data):
    online = sorted(data.english, key=lambda post: post.project)
    offline = (row for row in data.archived if is_english(row.tweet_language))
    merged = {str(post.post_id): (post.text, "online") for post in online}
    merged |= {row.tweetid: (row.tweet_text, "offline") for row in offline}
    for post_id, (text, source) in merged.items():
        if (scored := data.score(text)).hits:
            yield post_id, text, source, *scored.scores


def build_updated_lexicon(data):
    lexicon = {word: list(associations) for word, associations in data.lexicon.items()}
    for edit in sorted(data.lexicon_edits, key=lambda edit: edit.edit_no):
        if edit.emotion in EMOTIONS and edit.word not in MISSING_VALUES:
            associations = lexicon.setdefault(edit.word, [0] * len(EMOTIONS))
            associations[EMOTIONS.index(edit.emotion)] = edit.association or 0
    return lexicon


def lexicon_update_rescore(data):
    lexicon = build_updated_lexicon(data)
    for post in data.posts:
        for change in zip(
            EMOTIONS, post.scores, data.score(post.text, lexicon=lexicon).scores
        ):
            if change[1] != change[2]:
                yield post.project, post.post_id, *change


def store_reconciliation(data):
    source = {
        key: m[0].text or ""
        for key, m in group_by(data.identified, "project id").items()
    }
    stored = {
        (post.project, str(post.post_id)): post.text or "" for post in data.stored_posts
    }
    for project, keys in group_by(source | stored, lambda key: key[0]).items():
        source_only = sum(key not in stored for key in keys)
        store_only = sum(key not in source for key in keys)
        identical = sum(source.get(key) == stored.get(key) for key in keys)
        yield project, source_only, store_only, identical, len(
            keys
        ) - source_only - store_only - identical


def track_terms_append(data):
    sorted_uploads = sorted(
        data.track_uploads, key=lambda row: (row.submitted_at, row.upload_id)
    )
    uploads_by_project = group_by(sorted_uploads, "project")
    for config in data.project_configs:
        if config.search_terms is not None:
            terms = dict.fromkeys(search_terms(config.search_terms))
            for upload in uploads_by_project.get(config.project, []):
                terms = (
                    dict.fromkeys(search_terms(upload.tracks), upload.upload_id) | terms
                )
            yield from ((config.project, *item) for item in terms.items())


def track_backfill(data):
    terms = group_by(track_terms_append(data), lambda row: row[1])
    for row, post_id, text in streams.parse_feed_posts(data):
        matches = [
            match for term in matching_terms(terms, text) for match in terms[term]
        ]
        for project, project_matches in group_by(
            matches, lambda match: match[0]
        ).items():
            if all(upload_id is not None for *_, upload_id in project_matches):
                scores = data.score(text).scores
                yield project, row.seq_no, project_matches[0][1], coalesce(
                    post_id, "0"
                ), *scores
