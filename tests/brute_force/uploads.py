"""Reference implementations of the jobs that ingest files from landing folders."""

import csv
import io
import re
from datetime import UTC, date, datetime
from statistics import fmean
from types import SimpleNamespace
from xml.etree import ElementTree

from tests.brute_force import streams
from tests.brute_force.data import (
    coalesce,
    group_by,
    is_english,
    json_object,
    scalar,
    sums,
    tokenize,
)

STORE_PREFIXES_BY_JOB = {
    ("offline", "offline_classifier"): ["emotions_", "raw_offline_"],
    ("offline", "topic_loader"): ["topic_emotions_"],
    ("online", "streaming_service"): ["tweets_"],
    ("online", "online_loader"): ["raw_online_"],
    ("online", "online_classifier"): ["emotions_"],
}


def read_uploaded_files(data):
    """Return all files in upload order. For CSV files, ``rows`` holds the header and records."""
    files = []
    for (folder, name), records in group_by(
        data.landing_records, "folder file_name"
    ).items():
        text = "\n".join(
            r.record_text for r in sorted(records, key=lambda r: r.record_no)
        )
        rows = csv.reader(
            io.StringIO(text if name.endswith(".csv") else "", newline="")
        )
        uploaded_at = max(record.uploaded_at for record in records)
        attrs = {
            "text": text,
            "rows": [row for row in rows if row],
            "time": uploaded_at,
        }
        files.append(SimpleNamespace(folder=folder, name=name, **attrs))
    return sorted(files, key=lambda file: (file.time, file.name))


def _read_csv_folders(data):
    """Return each folder's columns, first file and records as (file, row_no, cells by column)."""
    folders = {}
    for folder, files in group_by(
        (f for f in read_uploaded_files(data) if f.rows), "folder"
    ).items():
        columns = [
            name or f"_c{position}" for position, name in enumerate(files[0].rows[0])
        ]
        padding = [""] * len(columns)
        records = [
            (
                file,
                row_no,
                {name: cell or None for name, cell in zip(columns, row + padding)},
            )
            for file in files
            for row_no, row in enumerate(file.rows[1:], 1)
        ]
        folders[folder] = SimpleNamespace(
            columns=columns, first=files[0], records=records
        )
    return folders


def _iter_csv_projects(data, job=None):
    folders = _read_csv_folders(data)
    for config in data.project_configs:
        if config.file_type == "CSV" and config.folder in folders:
            if job is None or job in (config.offline_jobs or []):
                yield config, folders[config.folder]


def _get_mapped_columns(config):
    mappings = json_object(config.field_mappings)
    return [coalesce(scalar(mappings, name), name) for name in ("id", "text")]


def landing_csv_cells(data):
    for name, folder in _read_csv_folders(data).items():
        for file, row_no, cells in folder.records:
            for position, named_cell in enumerate(cells.items()):
                yield name, file.name, row_no, position, *named_cell


def _infer_cell_types(cell):
    def can_parse(pattern, parser):
        try:
            return bool(
                re.fullmatch(pattern, cell, re.ASCII) and parser(cell) is not None
            )
        except (ValueError, OverflowError):
            return False

    return {
        "int": can_parse(r"[+-]?\d+", lambda text: int(text).to_bytes(4, signed=True)),
        "bigint": can_parse(
            r"[+-]?\d+", lambda text: int(text).to_bytes(8, signed=True)
        ),
        "double": can_parse(r"[-+.\deE]+", float),
        "boolean": cell.lower() in ("true", "false"),
        "date": can_parse(r"\d{4}-\d\d-\d\d", date.fromisoformat),
        "timestamp": can_parse(
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", datetime.fromisoformat
        ),
    }


def landing_schema_inference(data):
    for config, folder in _iter_csv_projects(data):
        rows = [cells for file, _, cells in folder.records if file is folder.first]
        for position, name in enumerate(folder.columns):
            checks = [_infer_cell_types(row[name]) for row in rows if row[name]]
            candidates = [
                dtype
                for dtype in _infer_cell_types("")
                if checks and all(c[dtype] for c in checks)
            ]
            yield config.project, position, name, [*candidates, "string"][
                0
            ], folder.first.name


def landing_file_audit(data):
    folders = _read_csv_folders(data)
    for file in read_uploaded_files(data):
        header = folders[file.folder].first.rows[0] if file.rows else []
        checks = {
            "not_csv": not file.name.endswith(".csv"),
            "empty": not file.rows,
            "header_differs": file.rows[:1] != [header],
            "no_rows": len(file.rows) == 1,
            "ok": True,
        }
        width_diffs = [len(row) - len(header) for row in file.rows[1:]]
        counts = (
            len(width_diffs),
            sum(d < 0 for d in width_diffs),
            sum(d > 0 for d in width_diffs),
        )
        yield file.folder, file.name, next(filter(checks.get, checks)), *counts


def landing_formats_read(data):
    def parse_records(file, file_type):
        if file_type == "JSON" and file.name.endswith(".json"):
            return [r for r in map(json_object, file.text.split("\n")) if r is not None]
        if file_type == "XML" and file.name.endswith(".xml"):
            rows = ElementTree.fromstring(file.text).iter("row")
            return [
                {child.tag: (child.text or "").strip() for child in row} for row in rows
            ]
        return []

    for config, folder in _iter_csv_projects(data):
        for file, _, cells in folder.records:
            yield config.project, file.name, *map(
                cells.get, _get_mapped_columns(config)
            )
    files_by_folder = group_by(read_uploaded_files(data), "folder")
    for config in data.project_configs:
        for file in files_by_folder.get(config.folder, []):
            for record in parse_records(file, config.file_type):
                fields = (
                    scalar(record, name) or None for name in _get_mapped_columns(config)
                )
                yield config.project, file.name, *fields


def _get_latest_offline_texts(data):
    latest = {}
    for config, folder in _iter_csv_projects(data, "offline_classifier"):
        id_column, text_column = _get_mapped_columns(config)
        for file, _, cells in folder.records:
            if cells.get(id_column) and text_column in cells:
                latest[config.project, cells[id_column]] = file, cells[text_column]
    return latest


def offline_classify(data):
    for key, (file, text) in _get_latest_offline_texts(data).items():
        yield *key, file.name, text, *data.score(text).scores


def topic_stream_load(data):
    output_columns = "tweetid", "tweet_text", "topic", "topic_weight"
    for config, folder in _iter_csv_projects(data, "topic_loader"):
        latest = {
            cells["X"]: (file, cells)
            for file, _, cells in folder.records
            if cells.get("X")
        }
        for row_id, (file, cells) in latest.items():
            yield config.project, row_id, file.name, *map(cells.get, output_columns)


def emotions_store_merge(data):
    writes = [
        (key, message.appended_at, 0, "online", message.text or "")
        for key, message in streams.get_latest_messages(data).items()
    ]
    writes += [
        (key, f.time, 1, "offline", text)
        for key, (f, text) in _get_latest_offline_texts(data).items()
    ]
    for key, versions in group_by(writes, lambda write: write[0]).items():
        _, written_at, _, source, text = max(versions)
        yield *key, source, written_at, len(versions) == 2, text, *data.score(
            text
        ).scores


def project_job_plan(data):
    for config in data.project_configs:
        for mode, jobs in (
            ("offline", config.offline_jobs),
            ("online", config.online_jobs),
        ):
            for job in set(jobs or []) - {None}:
                targets = [
                    prefix + config.project
                    for prefix in STORE_PREFIXES_BY_JOB.get((mode, job), [])
                ]
                has_source = config.folder is not None and config.file_type == "CSV"
                checks = {
                    "unknown_job": not targets,
                    "no_source": mode == "offline" and not has_source,
                    "no_terms": job == "streaming_service"
                    and not tokenize(config.search_terms),
                    "ready": True,
                }
                status = next(filter(checks.get, checks))
                yield config.project, mode, job, status, ",".join(targets) or None


def project_run_all(data):
    ready_jobs = {
        (row[0], row[2]): row[4] for row in project_job_plan(data) if row[3] == "ready"
    }
    published = [
        p for p in streams.published(data) if (p[0], "streaming_service") in ready_jobs
    ]
    message_keys = [(m.project, m.id) for m in data.messages] + [
        (p[0], p[2]) for p in published
    ]
    stored_keys = [(post.project, str(post.post_id)) for post in data.stored_posts]
    keys_by_job = {
        "streaming_service": [(project, row.seq_no) for project, row, *_ in published],
        "online_loader": stored_keys
        + [key for key in message_keys if key[1] is not None],
        "online_classifier": [
            (project, coalesce(post_id, "0")) for project, post_id in message_keys
        ],
        "offline_classifier": list(_get_latest_offline_texts(data)),
        "topic_loader": [row[:2] for row in topic_stream_load(data)],
    }
    keys_by_store = {}
    for (project, job), targets in ready_jobs.items():
        for target in targets.split(","):
            project_keys = (
                key for key_project, key in keys_by_job[job] if key_project == project
            )
            keys_by_store.setdefault((project, target), set()).update(project_keys)
    return [(*key, len(document_keys)) for key, document_keys in keys_by_store.items()]


def _get_latest_raw_documents(data):
    """Return the latest record for each (project, id) as a column-to-value mapping."""
    return {
        (config.project, cells[_get_mapped_columns(config)[0]]): cells
        for config, folder in _iter_csv_projects(data, "offline_classifier")
        for *_, cells in folder.records
        if cells.get(_get_mapped_columns(config)[0])
        and _get_mapped_columns(config)[1] in cells
    }


def raw_offline_typed_load(data):
    def parse_timestamp(cell):
        return datetime.fromisoformat(cell).replace(tzinfo=UTC)

    index_by_type = {
        "int": 0,
        "bigint": 0,
        "double": 1,
        "boolean": 2,
        "date": 3,
        "timestamp": 3,
    }
    parsers = int, float, lambda cell: cell.lower() == "true", parse_timestamp, str
    schemas = group_by(landing_schema_inference(data), lambda row: row[0])
    for key, cells in _get_latest_raw_documents(data).items():
        for _, position, name, dtype, _ in schemas[key[0]]:
            cell, index, values = cells[name], index_by_type.get(dtype, 4), [None] * 5
            type_mismatch = cell is not None and not _infer_cell_types(cell).get(
                dtype, True
            )
            if cell is not None and not type_mismatch:
                values[index] = parsers[index](cell)
            yield *key, position, name, dtype, type_mismatch, *values


def upload_backlog_ledger(data):
    files = group_by(
        (f for f in read_uploaded_files(data) if f.name.endswith(".csv")), "folder"
    )
    for job in ("offline_classifier", "topic_loader"):
        for config, folder in _iter_csv_projects(data, job):
            required, stored = (
                ["X"] if job == "topic_loader" else _get_mapped_columns(config)
            ), set()
            if not set(required) <= set(folder.columns):
                continue
            for file_no, file in enumerate(files[config.folder], 1):
                keys = [
                    cells[required[0]]
                    for f, _, cells in folder.records
                    if f.name == file.name
                ]
                incoming = set(keys) - {None}
                rejected = keys.count(None)
                counts = (
                    rejected,
                    len(keys) - rejected - len(incoming),
                    len(incoming - stored),
                    len(incoming & stored),
                )
                stored |= incoming
                yield config.project, job, file.name, file_no, len(keys), *counts, len(
                    stored
                )


def raw_stores_rescore(data):
    text_columns = {
        config.project: _get_mapped_columns(config)[1]
        for config in data.project_configs
    }
    versions = [
        (i, 0, p, text, lang) for p, i, _, text, lang in streams.online_raw_load(data)
    ]
    versions += [
        (r.tweetid, 1, None, r.tweet_text, r.tweet_language) for r in data.archived
    ]
    for (project, post_id), cells in _get_latest_raw_documents(data).items():
        text, lang = cells[text_columns[project]], cells.get("tweet_language")
        versions.append((post_id, 2, project, text, lang))
    for group in group_by(
        (r for r in versions if is_english(r[4])), lambda row: row[0]
    ).values():
        post_id, priority, project, text, _ = max(group, key=lambda row: row[:3])
        if (scored := data.score(text)).hits:
            yield post_id, project, (
                "offline" if priority else "online"
            ), text, *scored.scores


def topic_stores_report(data):
    def parse_number(pattern, cell):
        return float(cell) if re.fullmatch(pattern, cell or "", re.ASCII) else None

    rows = [
        ("static", r.topic, r.tweetid, r.topic_weight, r.tweet_text)
        for r in data.modelled
    ]
    for project, _, _, post_id, text, topic, weight in topic_stream_load(data):
        topic = parse_number(r"\d{1,9}(\.0+)?", topic)
        weight = parse_number(r"\d+(\.\d+)?([eE][-+]?\d+)?", weight)
        rows.append((f"topic_emotions_{project}", topic, post_id, weight, text))
    for store, store_rows in group_by(rows, lambda row: row[0]).items():
        for topic, group in group_by(store_rows, lambda row: row[1]).items():
            name = "unknown" if topic is None else str(int(topic))
            weights = [
                row[3] for row in group if row[3] is not None and 0 <= row[3] <= 1
            ]
            counts = (
                len(group),
                len({row[2] for row in group} - {None}),
                len(group) / len(store_rows),
            )
            scores = sums([data.score(row[4]) for row in group])
            yield store, name, *counts, fmean(weights) if weights else None, *scores
