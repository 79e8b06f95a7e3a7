"""Tables loaded as lists of records, with reference text processing and message parsing."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.porter import stem

EMOTIONS = "anger anticipation disgust fear joy negative positive sadness surprise trust".split()
BASIC_EMOTIONS = [name for name in EMOTIONS if name not in ("negative", "positive")]
MISSING_VALUES = {None, "", "#N/A N/A"} | set(
    "#N/A #NA -1.#IND -1.#QNAN -NaN -nan 1.#IND 1.#QNAN N/A NA NULL NaN n/a nan null".split()
)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def load_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject_constant,
    )


def json_object(text):
    try:
        value = load_json(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_nested(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def scalar(value, *path):
    value = get_nested(value, *path)
    if isinstance(value, bool):
        return str(value).lower()
    return str(value) if isinstance(value, str) else None


def parse_payload(payload):
    """Return (message, None) for a valid payload, or (None, rejection reason) otherwise."""
    if not (payload or b"").strip(b" \t\r\n"):
        return None, "empty"
    try:
        value = load_json(payload.decode())
    except UnicodeDecodeError:
        return None, "not_utf8"
    except ValueError:
        return None, "malformed"
    return (value, None) if isinstance(value, dict) else (None, "not_object")


def event_time(message):
    millis = scalar(message, "timestamp_ms") or ""
    if re.fullmatch("[0-9]{1,13}", millis):
        return EPOCH + timedelta(milliseconds=int(millis))
    return None


def tokenize(text):
    return re.findall(r"\w+", text or "")


def words(text):
    return [token.lower() for token in tokenize(text)]


def is_english(language_tag):
    return "en" in words(language_tag)


def search_terms(raw_terms):
    return {" ".join(words(term)) for term in (raw_terms or "").split(",")} - {""}


def matching_terms(terms, text):
    text_words = set(words(text))
    return sorted(term for term in terms if text_words.issuperset(term.split(" ")))


def group_by(items, key):
    key = attrgetter(*key.split()) if isinstance(key, str) else key
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def coalesce(value, default):
    return default if value is None else value


def sums(scored):
    return [
        sum(item.scores[index] for item in scored) for index in range(len(EMOTIONS))
    ]


def authors(posts):
    return len({post.author_id for post in posts} - {None})


class ReferenceTables:
    """Expose each Parquet table in a folder as a lazily loaded attribute."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, table):
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        setattr(self, table, [SimpleNamespace(**row) for row in rows])
        return getattr(self, table)

    @cached_property
    def stops(self):
        return {row.word for row in self.stop_words}

    @cached_property
    def lemmas(self):
        nouns = group_by((row for row in self.lemma_forms if row.pos == "n"), "surface")
        return {
            form: min((len(r.lemma), r.lemma) for r in rows)[1]
            for form, rows in nouns.items()
        }

    @cached_property
    def lexicon(self):
        associations = {
            (row.word, row.emotion): row.association for row in self.lexicon_entries
        }
        vocabulary = {word for word, _ in associations} - MISSING_VALUES
        return {
            word: [associations.get((word, name)) or 0 for name in EMOTIONS]
            for word in vocabulary
        }

    def term(self, token):
        return self.lemmas.get(stem(token), stem(token))

    def terms(self, text):
        return [self.term(token) for token in tokenize(text) if token not in self.stops]

    def score(self, text, row=None, lexicon=None):
        """Return a copy of ``row`` enriched with the terms, scores and labels of ``text``."""
        lexicon = coalesce(lexicon, self.lexicon)
        terms = self.terms(text)
        hits = [term for term in terms if term in lexicon]
        scores = [
            sum(lexicon[hit][index] for hit in hits) for index in range(len(EMOTIONS))
        ]
        by_name = dict(zip(EMOTIONS, scores))
        max_score = max(by_name[name] for name in BASIC_EMOTIONS)
        top_emotions = [
            name for name in BASIC_EMOTIONS if by_name[name] == max_score > 0
        ]
        net = by_name["positive"] - by_name["negative"]
        score_fields = {
            "terms": terms,
            "hits": hits,
            "scores": scores,
            "by_name": by_name,
            "net": net,
            "polarity": "positive" if net > 0 else "negative" if net < 0 else "neutral",
            "dominant": top_emotions[0] if top_emotions else "none",
            "tied": len(top_emotions) > 1,
        }
        return SimpleNamespace(**{**(vars(row) if row else {}), **score_fields})

    @cached_property
    def posts(self):
        return [self.score(post.text, post) for post in self.stored_posts]

    @cached_property
    def english(self):
        return [post for post in self.posts if is_english(post.lang)]

    @cached_property
    def english_originals(self):
        return [post for post in self.english if post.repost_of_id is None]

    @cached_property
    def distinct_posts(self):
        post_groups = group_by(self.posts, "post_id").values()
        return [min(rows, key=attrgetter("project")) for rows in post_groups]

    @cached_property
    def records(self):
        """Parsed, deduplicated records from the project topics, in arrival order."""
        parsed = []
        for row, *_ in group_by(
            self.broker_records, "topic partition_no offset_no"
        ).values():
            if row.topic.startswith("tweets_"):
                message, reason = parse_payload(row.payload)
                fields = {
                    "project": row.topic.removeprefix("tweets_"),
                    "id": scalar(message, "id"),
                    "text": scalar(message, "text"),
                    "lang": scalar(message, "lang"),
                    "author_id": scalar(message, "user", "id"),
                    "event_time": event_time(message),
                }
                parsed.append(
                    SimpleNamespace(**vars(row), **fields, body=message, reason=reason)
                )
        return sorted(
            parsed, key=attrgetter("appended_at", "partition_no", "offset_no")
        )

    @cached_property
    def messages(self):
        return [
            self.score(record.text, record)
            for record in self.records
            if not record.reason
        ]

    @cached_property
    def identified(self):
        return [message for message in self.messages if message.id is not None]

    @cached_property
    def archive(self):
        """Archive export rows sorted by row number, with empty strings converted to None."""
        rows = sorted(self.archive_rows, key=attrgetter("row_no"))
        normalized_rows = (
            {name: None if v == "" else v for name, v in vars(row).items()}
            for row in rows
        )
        return [SimpleNamespace(**row) for row in normalized_rows]

    @cached_property
    def archived(self):
        return [
            rows[0] for key, rows in group_by(self.archive, "tweetid").items() if key
        ]

    @cached_property
    def modelled(self):
        rows = sorted(self.topic_rows, key=attrgetter("row_no"))
        latest_rows = {row.x: row for row in rows if row.x is not None}
        return [self.score(row.tweet_text, row) for row in latest_rows.values()]
