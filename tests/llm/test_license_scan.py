import math
import textwrap

import pytest

from quayline.llm import plans
from quayline.llm.license_scan import LicenseScanner, find_licenses
from quayline.llm.license_templates import MIT, TEMPLATES, Template
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, prose

SCANNER = LicenseScanner()
STORED_LINES = {
    "licensed under the apache license, version 2.0": "Apache-2.0",
    "licensed under cc by-nc 4.0": "CC-BY-NC-4.0",
    "licensed under the gnu general public license, version 3": "GPL-3.0",
    "all rights reserved": "LicenseRef-All-Rights-Reserved",
    "released under the mit license": "MIT",
}


def confirmed(text, scanner=SCANNER):
    return [notice.license for notice in scanner.notices(text) if notice.confirmed]


def test_detects_every_template_in_surrounding_text_and_comments():
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 60), " * ")
        for variant in (template.text, comment):
            assert confirmed(f"{prose(seed)} {variant} {prose(-seed)}") == [
                template.license
            ]


def test_compression_ranking_matches_exhaustive_alignment():
    exhaustive_scanner = LicenseScanner(min_saving=-math.inf)
    for seed, template in enumerate(TEMPLATES[::3]):
        words = template.text.split()
        reworded = " ".join(
            "thus" if i % 9 == 8 else word for i, word in enumerate(words)
        )
        text = f"{prose(seed, 30)} {reworded} {prose(-seed, 30)}"
        assert confirmed(text) == confirmed(text, exhaustive_scanner)


def test_matching_template_ranks_first_and_unrelated_text_has_no_candidates():
    words = MIT.lower().replace(",", "").split()
    assert SCANNER.winners(words, TEMPLATES)[0][1].text == MIT
    assert SCANNER.winners(prose(1, 30).split(), TEMPLATES) == []


def test_reports_word_level_diff():
    text = "é📦 " + MIT.strip().replace("any person", "anybody").replace("merge, ", "")
    [notice] = SCANNER.notices(text)
    assert (notice.start, notice.end, notice.confirmed) == (3, len(text), True)
    assert (notice.missing, notice.added) == (["any", "person", "merge"], ["anybody"])


@pytest.mark.parametrize(
    "text",
    [
        "This is not licensed under the MIT License.",
        "Released under the Acme License.",
        "Licensed under the GNU General Public License, version 7.",
        "She got her driving licence, and knows her rights.",
        MIT.replace("is hereby granted", "is not hereby granted"),
    ],
)
def test_near_misses_are_not_confirmed(text):
    assert confirmed(text) == []


def test_detects_adjacent_and_repeated_notices():
    text = "All rights reserved. Licenced under CC BY-NC-SA 4.0. Released under the GNU GPL v3.0\n"
    expected = ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-SA-4.0", "GPL-3.0"]
    assert confirmed(text * 40) == expected * 40


def test_custom_templates_require_matching_cue():
    custom_templates = [Template("Acme-1.0", "May be shared among Acme staff.", "Acme")]
    scanner = LicenseScanner(custom_templates, cues="acme")
    assert confirmed("It may be shared among Acme staff", scanner) == ["Acme-1.0"]
    with pytest.raises(ValueError):
        LicenseScanner(custom_templates)


def test_stored_corpus_matches_substring_search(spark, data_dir, documents):
    actual = (
        plans.document_licenses(spark, data_dir).select("doc_id", "licenses").collect()
    )
    assert dict(actual) == {
        doc_id: ",".join(
            name for line, name in STORED_LINES.items() if line in text.lower()
        )
        for doc_id, text in documents.items()
    }


def test_handles_edge_case_rows_and_notice_at_end_of_text(corpus):
    result_df = find_licenses(
        corpus([*EDGE_CASE_ROWS, (1, "é " * 300_000 + "All rights reserved")]), SCANNER
    )
    starts = [
        (row.doc_id, [notice.start for notice in row.notices])
        for row in result_df.collect()
    ]
    assert sort_rows(starts) == sort_rows(
        [*((i, []) for i, _ in EDGE_CASE_ROWS), (1, [600_000])]
    )
    assert find_licenses(corpus([])).isEmpty()
