"""Brute-force references for exact queries not expressible in SQL. Each takes the data directory."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

from tests.plain import graphs
from tests.plain.formats import (
    parse_caret_rows,
    tag_spans,
    parse_markup_rows,
    properties,
    parse_article,
    find_sentence_spans,
    find_term_hits,
)
from tests.support import read_table

TARGETS = ("672", "675")
ANNOT_SET_BY_FOLDER = {"om": "section", "pubtator": "pubtator", "scnlp": "scnlp"}
REFERENCE_QUERIES = {}


def plain_version(function):
    REFERENCE_QUERIES[function.__name__] = function
    return function


class StoredMention(NamedTuple):
    doc_id: str
    annot_type: str
    start: int
    end: int
    annot_id: int
    identifier: str | None
    orig: str | None

    @property
    def linked(self) -> bool:
        return self.identifier not in (None, "", "-")


def parse_stored_mention(
    doc_id, annot_type, start, end, annot_id, other
) -> StoredMention:
    decoded = properties(other)
    return StoredMention(
        doc_id,
        annot_type,
        start,
        end,
        annot_id,
        decoded.get("identifier"),
        decoded.get("orig"),
    )


def read_stored_mentions(data_dir) -> set[StoredMention]:
    rows = read_table(data_dir, "annotations")
    return {
        parse_stored_mention(row[0], *row[2:]) for row in rows if row[1] == "pubtator"
    }


def read_mentions_by_sentence(data_dir) -> list[list[StoredMention]]:
    """Return the distinct mentions contained in each distinct sentence span."""
    mentions_by_doc = defaultdict(list)
    sort_key = attrgetter("start")
    for mention in sorted(read_stored_mentions(data_dir), key=sort_key):
        mentions_by_doc[mention.doc_id].append(mention)

    def get_sentence_mentions(doc_id, start, end) -> list[StoredMention]:
        mentions = mentions_by_doc[doc_id]
        candidates = mentions[
            bisect_left(mentions, start, key=sort_key) : bisect_right(
                mentions, end, key=sort_key
            )
        ]
        return filter_mentions_in_span(candidates, start, end)

    rows = read_table(data_dir, "annotations")
    sentences = {
        (row[0], *row[3:5]) for row in rows if row[1:3] == ("scnlp", "sentence")
    }
    return [get_sentence_mentions(*sentence) for sentence in sentences]


def filter_mentions_in_span(mentions, start, end) -> list[StoredMention]:
    return [
        mention for mention in mentions if start <= mention.start and mention.end <= end
    ]


def find_cell_lines_with_targets(mentions_by_sentence) -> set[StoredMention]:
    return {
        mention
        for mentions in mentions_by_sentence
        if any(candidate.identifier in TARGETS for candidate in mentions)
        for mention in mentions
        if mention.annot_type == "cellline"
    }


def build_gene_graph(data_dir) -> graphs.Adjacency:
    gene_sets = (
        {
            mention.identifier
            for mention in mentions
            if mention.linked and mention.annot_type == "gene"
        }
        for mentions in read_mentions_by_sentence(data_dir)
    )
    return graphs.build_adjacency(
        (*pair, 1) for genes in gene_sets for pair in combinations(genes, 2)
    )


def read_articles(data_dir):
    for response_id, doc_id, _, raw_xml in read_table(data_dir, "xml_responses"):
        yield response_id, doc_id, parse_article(raw_xml)


def read_responses_oldest_first(data_dir):
    return sorted(
        read_table(data_dir, "xml_responses"), key=lambda row: (row[2], row[0])
    )


def read_latest_bodies(data_dir) -> dict[str, str]:
    return {
        doc_id: body
        for _, doc_id, _, body in read_responses_oldest_first(data_dir)
        if body is not None
    }


def read_listed_articles(data_dir):
    bodies = read_latest_bodies(data_dir)
    key_counts = Counter(
        key for key, stage in read_table(data_dir, "doc_keys") if stage == "extract"
    )
    return [
        (key, n_lines, parse_article(bodies.get(key)))
        for key, n_lines in key_counts.items()
    ]


def with_caret_line(annot_set, annot_type, start, end, annot_id, other):
    line = f"{annot_id}^{annot_set}^{annot_type}^{start}^{end}^{other}"
    return annot_set, annot_type, start, end, annot_id, other, line


@plain_version
def xml_passages(data_dir):
    for response_id, doc_id, article in read_articles(data_dir):
        for index, passage in enumerate(article.passages):
            passage_fields = (
                passage.passage_type,
                passage.year,
                passage.start,
                passage.end,
                passage.text,
            )
            yield response_id, doc_id, index, *passage_fields, len(passage.mentions)


@plain_version
def xml_rejected_responses(data_dir):
    return [
        (*ids, article.reason)
        for *ids, article in read_articles(data_dir)
        if article.reason
    ]


@plain_version
def xml_entity_annotations(data_dir):
    for response_id, doc_id, article in read_articles(data_dir):
        for index, mention in enumerate([] if article.reason else article.mentions):
            other = f"orig={quote(mention.orig, '')}&identifier={quote(mention.identifier, '')}"
            row = "pubtator", mention.annot_type, *mention.span, mention.annot_id, other
            yield response_id, index, doc_id, *with_caret_line(*row)


@plain_version
def xml_section_annotations(data_dir):
    for response_id, doc_id, article in read_articles(data_dir):
        if not article.reason:
            title = article.title
            abstract = article.abstract
            year = article.title.year or ""
            for row in (
                (
                    "document",
                    title.start,
                    abstract.end,
                    1,
                    f"year={year}&origAnnotID=1",
                ),
                ("title", title.start, title.end, 2, "parentId=1&origAnnotID=2"),
                (
                    "abstract",
                    abstract.start,
                    abstract.end,
                    3,
                    "parentId=1&origAnnotID=3",
                ),
            ):
                yield response_id, doc_id, *with_caret_line("section", *row)


@plain_version
def extract_xml_corpus(data_dir):
    for key, n_lines, article in read_listed_articles(data_dir):
        if article.reason:
            yield key, n_lines, "F", None, None, None, None
        else:
            year = article.title.year or ""
            end = article.abstract.end
            yield key, n_lines, "S", article.text, year, end, len(article.mentions)


@plain_version
def xml_to_cell_line_report(data_dir):
    mentions_by_identifier = defaultdict(list)
    for key, _, article in read_listed_articles(data_dir):
        if not article.reason:
            mentions = [
                StoredMention(
                    key,
                    parsed.annot_type,
                    *parsed.span,
                    index,
                    parsed.identifier,
                    parsed.orig,
                )
                for index, parsed in enumerate(article.mentions)
            ]
            by_sentence = [
                filter_mentions_in_span(mentions, *span)
                for span in find_sentence_spans(article.text)
            ]
            for mention in find_cell_lines_with_targets(by_sentence):
                mentions_by_identifier[mention.identifier].append(mention)
    for identifier, mentions in mentions_by_identifier.items():
        labels = "|".join(sorted({mention.orig for mention in mentions}))
        yield identifier, labels, len(mentions), len(
            {mention.doc_id for mention in mentions}
        )


@plain_version
def resume_xml_extraction(data_dir):
    latest_per_run = defaultdict(dict)
    for response_id, doc_id, fetched_at, body in read_responses_oldest_first(data_dir):
        if body is not None:
            run = 1 if fetched_at < datetime(2024, 3, 15, tzinfo=UTC) else 2
            latest_per_run[doc_id][run] = response_id, parse_article(body)
    for doc_id, runs in latest_per_run.items():
        response_id, article = runs[max(runs)]
        outcome = ("F", None) if article.reason else ("S", len(article.mentions))
        yield doc_id, response_id, max(runs), len(runs), *outcome


@plain_version
def upsert_document_strings(data_dir):
    merged = {
        doc_id: (text, "kept") for doc_id, text in read_table(data_dir, "doc_strings")
    }
    for doc_id, body in read_latest_bodies(data_dir).items():
        if not (article := parse_article(body)).reason:
            action = "inserted"
            if doc_id in merged:
                action = "unchanged" if merged[doc_id][0] == article.text else "updated"
            merged[doc_id] = article.text, action
    return [(doc_id, *row) for doc_id, row in merged.items()]


@plain_version
def stream_xml_ingest(data_dir):
    for *ids, article in read_articles(data_dir):
        if article.reason:
            yield *ids, "F", None, None, None
        else:
            n_sentences = len(find_sentence_spans(article.text))
            yield *ids, "S", len(article.text), len(article.mentions), n_sentences


@plain_version
def stream_current_strings(data_dir):
    versions_by_doc = defaultdict(list)
    for response_id, doc_id, _, body in read_responses_oldest_first(data_dir):
        if not (article := parse_article(body)).reason:
            versions_by_doc[doc_id].append((response_id, article.text))
    return [
        (doc_id, *versions[-1], len(versions))
        for doc_id, versions in versions_by_doc.items()
    ]


@plain_version
def stream_target_sentence_matches(data_dir):
    files = {
        row[:2]: list(parse_caret_rows(row[3]))
        for row in read_table(data_dir, "caret_files")
    }
    mentions_by_sentence = []
    for doc_id in {doc_id for doc_id, _ in files}:
        mentions = [
            parse_stored_mention(doc_id, *row[1:])
            for row in files.get((doc_id, "pubtator"), [])
        ]
        sentences = [
            row[2:4] for row in files.get((doc_id, "scnlp"), []) if row[1] == "sentence"
        ]
        mentions_by_sentence += [
            filter_mentions_in_span(mentions, *span) for span in sentences
        ]
    return [
        (mention.doc_id, *mention[2:])
        for mention in find_cell_lines_with_targets(mentions_by_sentence)
    ]


@plain_version
def gene_marked_concordance(data_dir):
    texts = dict(read_table(data_dir, "doc_strings"))
    mentions = read_stored_mentions(data_dir)
    cell_lines = find_cell_lines_with_targets(read_mentions_by_sentence(data_dir))
    for row in sorted(mention[:5] for mention in cell_lines)[:10]:
        doc_id, _, start, end, _ = row
        text = texts.get(doc_id)
        context_start = max(start - 60, 0)
        gene_spans = {
            mention[2:4] for mention in mentions if mention[:2] == (doc_id, "gene")
        }
        yield *row, (
            None
            if text is None
            else tag_spans(
                text[context_start : end + 60], context_start, gene_spans, "gene"
            )
        )


@plain_version
def dictionary_entity_annotations(data_dir):
    concepts_by_term = defaultdict(set)
    for term, *concept in read_table(data_dir, "lexicon"):
        concepts_by_term[term].add(tuple(concept))
    terms = set(concepts_by_term)
    max_term_length = max(map(len, concepts_by_term), default=0)
    for doc_id, text in read_table(data_dir, "doc_strings"):
        for start, end in find_term_hits(text or "", terms, max_term_length):
            for annot_type, identifier in concepts_by_term[text[start:end]]:
                yield doc_id, annot_type, start, end, text[start:end], identifier


@plain_version
def dictionary_agreement(data_dir):
    doc_ids_with_text = {
        doc_id
        for doc_id, text in read_table(data_dir, "doc_strings")
        if text is not None
    }
    common_doc_ids = doc_ids_with_text & {
        row[0] for row in read_table(data_dir, "annotations")
    }
    hits = {
        row[:4]
        for row in dictionary_entity_annotations(data_dir)
        if row[0] in common_doc_ids
    }
    stored = {
        row[:4] for row in read_stored_mentions(data_dir) if row[0] in common_doc_ids
    }
    counts = [Counter(row[1] for row in rows) for rows in (hits, stored, hits & stored)]
    for annot_type in counts[0] | counts[1]:
        *totals, n_matched = (counter[annot_type] for counter in counts)
        yield annot_type, *totals, n_matched, *(
            n_matched / total if total else None for total in totals
        )


@plain_version
def gene_network_components(data_dir):
    return graphs.component_rows(build_gene_graph(data_dir))


@plain_version
def gene_network_pagerank(data_dir):
    return graphs.page_rank_rows(build_gene_graph(data_dir))


@plain_version
def gene_hops_from_targets(data_dir):
    return graphs.hop_rows(build_gene_graph(data_dir), TARGETS)


@plain_version
def propose_offset_repairs(data_dir):
    texts = dict(read_table(data_dir, "doc_strings"))
    for mention in read_stored_mentions(data_dir):
        text, orig, start = texts.get(mention.doc_id), mention.orig, mention.start
        if not orig or (
            len(orig) == mention.end - start and (text or "").startswith(orig, start)
        ):
            continue
        match_offsets = [
            offset for offset in range(len(text or "")) if text.startswith(orig, offset)
        ]
        if match_offsets:
            nearest_offset = min(match_offsets, key=lambda offset: abs(offset - start))
            yield *mention[:5], orig, nearest_offset, nearest_offset + len(
                orig
            ), nearest_offset - start, None
        else:
            yield *mention[:5], orig, None, None, None, (
                "no_string" if text is None else "not_found"
            )


@plain_version
def xml_markup_annotations(data_dir):
    responses = read_table(data_dir, "xml_responses")
    return [
        (*row[:2], *element)
        for row in responses
        for element in parse_markup_rows(row[3])
    ]


@plain_version
def process_stage_backlogs(data_dir):
    bodies = read_latest_bodies(data_dir)
    texts = dict(read_table(data_dir, "doc_strings"))
    files = {row[:2]: row[3] for row in read_table(data_dir, "caret_files")}
    for key in dict(read_table(data_dir, "doc_keys")):
        article = parse_article(bodies.get(key))
        text = texts.get(key)
        generated_counts = {}
        if not article.reason:
            text = article.text
            generated_counts = {"om": 3, "pubtator": len(article.mentions)}
        if text is not None:
            generated_counts["scnlp"] = len(find_sentence_spans(text))
        for folder in ANNOT_SET_BY_FOLDER:
            if folder in generated_counts:
                yield key, folder, "made", generated_counts[folder]
            elif (key, folder) in files:
                yield key, folder, "given", len(
                    list(parse_caret_rows(files[key, folder]))
                )
            else:
                yield key, folder, "missing", 0


@plain_version
def refresh_store_from_xml(data_dir):
    texts = dict(read_table(data_dir, "doc_strings"))
    counts = Counter(row[:2] for row in read_table(data_dir, "annotations"))
    existing_doc_ids = {*texts, *(doc_id for doc_id, _ in counts)}
    lengths = {doc_id: len(text) for doc_id, text in texts.items() if text is not None}
    rows = {
        key: (
            None,
            "kept",
            lengths.get(key),
            *(counts[key, name] for name in ANNOT_SET_BY_FOLDER.values()),
        )
        for key in existing_doc_ids
    }
    latest_responses = {
        row[1]: row
        for row in read_responses_oldest_first(data_dir)
        if row[3] is not None
    }
    for response_id, doc_id, _, body in latest_responses.values():
        if not (article := parse_article(body)).reason:
            doc_stats = (
                len(article.text),
                3,
                len(article.mentions),
                len(find_sentence_spans(article.text)),
            )
            rows[doc_id] = (
                response_id,
                "replaced" if doc_id in existing_doc_ids else "inserted",
                *doc_stats,
            )
    return [(doc_id, *row) for doc_id, row in rows.items()]


def expected_published_rows(data_dir, replacements: dict):
    annotation_sets = defaultdict(list)
    for doc_id, *row in read_table(data_dir, "annotations"):
        annotation_sets[doc_id, row[0]].append(row)
    for (doc_id, annot_set), rows in (annotation_sets | replacements).items():
        _, _, starts, ends, _, other_values = zip(*rows)
        for folder in (
            folder
            for folder in ANNOT_SET_BY_FOLDER
            if ANNOT_SET_BY_FOLDER[folder] == annot_set
        ):
            n_chars = sum(len(other or "") for other in other_values)
            yield folder, doc_id, len(rows), min(starts), max(ends), n_chars


@plain_version
def publish_current_store(data_dir):
    return expected_published_rows(data_dir, {})


@plain_version
def publish_plain_store(data_dir):
    valid_annotation_sets = {
        (doc_id, ANNOT_SET_BY_FOLDER[folder]): rows
        for doc_id, folder, _, text in read_table(data_dir, "caret_files")
        if len(rows := list(parse_caret_rows(text)))
        == len(text.rstrip("\n").split("\n"))
    }
    return expected_published_rows(data_dir, valid_annotation_sets)


@plain_version
def pack_document_files(data_dir):
    files = {row[:2]: row[3] for row in read_table(data_dir, "caret_files")}
    files |= {
        (doc_id, "str"): text for doc_id, text in read_table(data_dir, "doc_strings")
    }
    for key in dict(read_table(data_dir, "doc_keys")):
        for folder in ("str", *ANNOT_SET_BY_FOLDER):
            if (content := files.get((key, folder))) is None:
                yield key, folder, "missing", None, None
            else:
                yield key, folder, "present" if content else "empty", len(
                    content.encode()
                ), content
