"""Reference implementations of the text preprocessing, scoring and lexicon queries."""

import re
from collections import Counter

from tests.brute_force.data import (
    EMOTIONS,
    authors,
    group_by,
    is_english,
    scalar,
    sums,
    tokenize,
    words,
)
from tests.brute_force.porter import stem


def post_tokens(data):
    for post in data.stored_posts:
        for position, token in enumerate(tokenize(post.text)):
            yield post.project, post.post_id, position, token, token in data.stops


def stem_vocabulary(data):
    counts = Counter(
        token for post in data.stored_posts for token in tokenize(post.text)
    )
    return [(token, stem(token), count) for token, count in counts.items()]


def lemma_vocabulary(data):
    counts = Counter(
        stem(token) for *_, token, is_stop in post_tokens(data) if not is_stop
    )
    return [
        (s, data.lemmas.get(s, s), s in data.lemmas, count)
        for s, count in counts.items()
    ]


def post_terms(data):
    return [
        (p.project, p.post_id, *entry)
        for p in data.posts
        for entry in enumerate(p.terms)
    ]


def lexicon_matrix(data):
    return [(word, *values) for word, values in data.lexicon.items()]


def lexicon_emotion_summary(data):
    emotions = group_by(
        (row for row in data.lexicon_entries if row.word in data.lexicon), "emotion"
    )
    for position, name in enumerate(sorted(emotions)):
        rows = emotions[name]
        associated_count = sum((row.association or 0) > 0 for row in rows)
        yield name, position, len(rows), associated_count, len(data.lexicon) - len(rows)


def post_emotion_scores(data):
    return [
        (p.project, p.post_id, len(p.terms), len(p.hits), *p.scores) for p in data.posts
    ]


def emotion_word_hits(data):
    for post in data.posts:
        for word, count in Counter(post.hits).items():
            contributions = [value * count for value in data.lexicon[word]]
            yield post.project, post.post_id, word, count, post.terms.index(
                word
            ), *contributions


def unmatched_posts(data):
    for post in data.english:
        stages = {
            "no_text": post.text,
            "no_tokens": tokenize(post.text),
            "only_stop_words": post.terms,
            "no_lexicon_word": post.hits,
        }
        if not post.hits:
            yield post.project, post.post_id, next(
                reason for reason, output in stages.items() if not output
            )


def emotion_record_entries(data):
    for post in data.posts:
        record = {
            **post.by_name,
            "tweet_id": post.post_id,
            "tweet_text": post.text or "",
        }
        for name, value in record.items():
            yield post.project, post.post_id, name, str(value)


def stemmed_lexicon_scores(data):
    words_by_term = group_by(
        (word for word in data.lexicon if tokenize(word) == [word]), data.term
    )
    stemmed_lexicon = {
        term: [max(values) for values in zip(*map(data.lexicon.get, group))]
        for term, group in words_by_term.items()
    }
    for post in data.posts:
        rescored = data.score(post.text, lexicon=stemmed_lexicon)
        yield post.project, post.post_id, len(rescored.hits), len(
            post.hits
        ), *rescored.scores


def unreachable_lexicon_words(data):
    word_counts = Counter(
        word for post in data.stored_posts for word in words(post.text)
    )
    for word, values in data.lexicon.items():
        terms = data.terms(word)
        if any(values) and terms != [word]:
            matches_other_entry = len(terms) == 1 and terms[0] in data.lexicon
            yield word, " ".join(terms), matches_other_entry, word_counts[word.lower()]


def lexicon_coverage(data):
    groups = group_by(
        data.posts, lambda post: (post.project, [*words(post.lang), "und"][0])
    )
    for key, posts in groups.items():
        terms = [term for post in posts for term in post.terms]
        hits = [term for post in posts for term in post.hits]
        matched = sum(bool(p.hits) for p in posts)
        scored = sum(max(p.scores) > 0 for p in posts)
        counts = len(terms), len(hits), len(set(terms)), len(set(hits))
        yield *key, len(posts), matched, scored, *counts, (
            len(hits) / len(terms) if terms else None
        )


def lexicon_gap_terms(data):
    for project, posts in group_by(data.english, "project").items():
        by_term = group_by(
            ((t, post) for post in posts for t in set(post.terms)), lambda x: x[0]
        )
        missing = [
            term
            for term in by_term
            if term not in data.lexicon and term not in data.stops
        ]
        for rank, term in enumerate(
            sorted(missing, key=lambda t: (-len(by_term[t]), t))[:50], 1
        ):
            term_posts = [post for _, post in by_term[term]]
            unmatched_count = sum(not post.hits for post in term_posts)
            yield project, rank, term, len(term_posts), unmatched_count, authors(
                term_posts
            )


def document_emotion_scores(data):
    for doc in (
        data.score(row.text, row) for row in data.documents if is_english(row.lang)
    ):
        yield doc.doc_id, doc.source, len(doc.terms), len(doc.hits), *doc.scores


def truncated_text_losses(data):
    latest = {(message.project, message.id): message for message in data.identified}
    texts = (
        (m, scalar(m.body, "extended_tweet", "full_text")) for m in latest.values()
    )
    pairs = [
        (truncated, data.score(text)) for truncated, text in texts if text is not None
    ]
    for project, group in group_by(pairs, lambda pair: pair[0].project).items():
        polarity_changes = sum(
            truncated.polarity != full.polarity for truncated, full in group
        )
        before, after = map(sums, zip(*group))
        yield project, len(group), polarity_changes, *(
            new - old for old, new in zip(before, after)
        )


def _extract_negated_tokens(text):
    negators = "not", "no", "nor", "never", "without", "cannot"
    remaining_scope, prev_end = 0, 0
    for token in re.finditer(r"\w+", text or ""):
        if text[prev_end : token.start()].strip(" "):
            remaining_scope = 0
        if remaining_scope:
            remaining_scope -= 1
            yield token[0]
        if token[0].lower() in negators or text[: token.end()][-3:].lower() in (
            "n't",
            "n’t",
        ):
            remaining_scope = 3
        prev_end = token.end()


def negated_emotion_shares(data):
    for project, posts in group_by(data.english, "project").items():
        negated = [
            data.score(" ".join(_extract_negated_tokens(post.text))) for post in posts
        ]
        for emotion, score, negated_score in zip(EMOTIONS, sums(posts), sums(negated)):
            yield project, emotion, score, negated_score, (
                negated_score / score if score else None
            )
