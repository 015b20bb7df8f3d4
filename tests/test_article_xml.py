"""Compare Spark and ElementTree parsing of valid and deliberately corrupted synthetic articles."""

import pytest

from spanloom.operators.articles import parse_articles
from tests.odd_corpus import annotation_xml, article_xml
from tests.plain.formats import parse_article
from tests.support import assert_same_rows, create_df, get_query_plan

MENTION_XML = annotation_xml(identifier=" a&amp;&#120574;<![CDATA[<]]> ", text="é ")
ARTICLE_XML = (
    "<!-- a --> " + article_xml("𝛾 &lt; <![CDATA[x]]>", " b\n", MENTION_XML) + "\n"
)
INLINE_MARKUP_XML = article_xml(
    'a<i b=">">c<text>d</text></i><br/>\r\ne', "<?f g?>h<!--<i>--> ", MENTION_XML
)


def damaged(xml: str) -> set[str]:
    return {xml[:offset] for offset in range(len(xml))} | {
        xml[:offset] + replacement + xml[offset + n_deleted :]
        for offset in range(len(xml))
        for replacement in ("", " ", "7", "x", "<", "&", '"', xml[offset].upper())
        for n_deleted in (0, 1)
    }


def test_values_include_all_character_data_and_names_are_case_sensitive(spark):
    def with_year(year: str) -> str:
        return base_xml.replace(
            "<offset>", f'<infon key="year">{year}</infon><offset>', 1
        )

    base_xml = article_xml("T", "A")
    blank_infon = '<infon key="a"> </infon>'
    extra_passage = '<Passage><infon key="type">title</infon><offset>0</offset></Passage></document>'
    cases = [
        (article_xml("The <i>BRCA1</i> gene", "A"), None, "The BRCA1 gene A", 14, ""),
        (article_xml("&lt;i>x<b/>", "A"), None, "<i>x A", 4, ""),
        (with_year("19<!--c-->99"), None, "T A", 1, "1999"),
        (with_year("1<b>9</b>9<infon>9</infon>"), None, "T A", 1, "1999"),
        (with_year("&#32;"), None, "T A", 1, " "),
        (
            article_xml(f"<![CDATA[{blank_infon}]]>", "A"),
            None,
            f"{blank_infon} A",
            24,
            "",
        ),
        (base_xml.replace("collection", "Collection"), "no_document", None, None, None),
        (base_xml.replace("</document>", extra_passage), None, "T A", 1, ""),
        (base_xml.replace("key=", "Key=", 1), "no_title", None, None, None),
    ]
    responses_df = create_df(
        spark, [(case[0], case[0]) for case in cases], "body STRING, raw_xml STRING"
    )
    parsed_df = parse_articles(responses_df)
    assert_same_rows(
        parsed_df.select("body", "reason", "text", "title.end_offset", "pub_year"),
        cases,
    )
    assert "Python" not in get_query_plan(parsed_df)


@pytest.mark.parametrize(
    "original",
    [ARTICLE_XML, INLINE_MARKUP_XML, article_xml(rest=annotation_xml())],
    ids=len,
)
def test_truncated_and_mutated_xml_matches_reference_parser(spark, original):
    bodies = damaged(original)

    def build_expected_row(body: str) -> tuple:
        article = parse_article(body)
        if article.reason:
            return body, article.reason, None, None
        return (
            body,
            None,
            article.text,
            [mention.identifier for mention in article.mentions],
        )

    responses_df = create_df(
        spark, [(body, body) for body in bodies], "body STRING, raw_xml STRING"
    )
    parsed_df = parse_articles(responses_df).select(
        "body", "reason", "text", "mentions.identifier"
    )
    assert_same_rows(parsed_df, map(build_expected_row, bodies))
