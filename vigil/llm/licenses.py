"""Find texts that are, as a whole, a known licence."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word; the left one is replaced by the right one.
SPELLINGS = {
    "acknowledgment": "acknowledgement",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "licence": "license",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "per cent": "percent",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
    "www apache org licenses license 2 0": "www apache org licenses",
    "https:": "http:",
}

#: Words that a text goes on with after naming who holds the rights.
_AFTER_NOTICE = (
    "permission is|permission to use|redistribution and use|licensed under|everyone is permitted|all rights reserved|"
    "this (?:program|library|software|font software|license|work|file|is free)|copyright c |copyright [0-9]{4}|"
    "terms and conditions|apache license|mozilla public license|gnu (?:general|lesser|library|free)|boost software license|"
    "creative commons|attribution sharealike|the artistic license|sil open font license"
)
#: Who holds the rights, in a text of words and single spaces; it differs from copy to copy, and so do its line breaks.
RIGHTS_NOTICE = (
    r"(?:^ ?copyright |\bc(?:opyright ?(?:c |: ?|by |year |yyyy |dates |[0-9]{4})| [0-9]{4}\b))"
    rf"(?:.{{0,300}}?(?=\b(?:{_AFTER_NOTICE}))|.{{0,100}}$)"
)
#: The title that many copies of a short licence start with. The last + keeps the matcher from recursing on every word.
TITLE = (
    r"^ ?(?:(?:the|mit|expat|isc|iscl|0bsd|bsd|new|revised|modified|simplified|free|or|zero|[0-4]|clause|"
    r"internet systems consortium|licen[sc]e) )++"
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Public licences by their SPDX name; the longer ones lie in a folder of text files.
KNOWN_LICENSES = {
    "0BSD": _ISC_GRANT.format(condition="") + "\n\n" + _ISC_WARRANTY,
    "BSD-2-Clause": _BSD_GRANT + _BSD_WARRANTY,
    "BSD-3-Clause": _BSD_GRANT + _BSD_NAMES + _BSD_WARRANTY,
    "ISC": _ISC_GRANT.format(
        condition=", provided that the above copyright notice and this permission notice appear in all copies"
    ) + "\n\n" + _ISC_WARRANTY,
    "MIT": _MIT,
}


def license_texts() -> dict[str, str]:
    """All built-in licences; fails where the folder of the longer ones is missing, since a lookup would miss them."""
    longer = files("vigil.llm").joinpath("license_texts")
    return KNOWN_LICENSES | {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in longer.iterdir()}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licences as a table of ``license_id`` and ``text``."""
    return spark.createDataFrame(sorted(license_texts().items()), "license_id string, text string")


def _whole_and_terms(text: Column) -> Column:
    """A licence, and its terms without the advice that follows them, with and without their closing line."""
    end = r"(?is)(\bend\s+of\s+terms\s+and\s+conditions\b).*"
    return F.array_distinct(F.array(text, F.regexp_replace(text, end, "$1"), F.regexp_replace(text, end, "")))


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text without case, punctuation, spacing, title, rights notices and spelling variants.

    Null if nothing but such parts is left.
    """
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit("(c)")), r"[^\p{L}\p{N}:]+", " ")
    plain = F.replace(F.regexp_replace(plain, RIGHTS_NOTICE, ""), F.lit("all rights reserved"), F.lit(""))
    plain = F.regexp_replace(F.ltrim(plain), TITLE, "")
    plain = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS.items(), plain)
    plain = F.replace(F.replace(plain, F.lit(" "), F.lit("")), F.lit(":"), F.lit(""))
    return F.when(F.length(plain) > 0, F.sha2(plain, 256))


def find_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Look up every whole text among the known licences by its canonical digest.

    ``documents`` has ``doc_id`` and ``text``; ``licenses`` has ``license_id``
    and ``text``. Returns one row per document: ``doc_id``, ``digest`` and
    ``license_ids``, the sorted licences with that digest. A text that is null,
    empty or only punctuation has a null digest and no licence; repeated rows
    are returned as often as they come; other columns are ignored. Only
    digests are joined, never texts. A licence also matches without the advice
    on its use that follows the end of its terms.
    """
    known = (
        licenses.select("license_id", F.explode(_whole_and_terms(F.col("text"))).alias("text"))
        .select("license_id", canonical_digest(F.col("text")).alias("digest"))
        .where("digest is not null and license_id is not null")
        .groupBy("digest")
        .agg(F.array_sort(F.collect_set("license_id")).alias("license_ids"))
    )
    none = F.array().cast("array<string>")
    return (
        documents.select("doc_id", canonical_digest(F.col("text")).alias("digest"))
        .join(known, "digest", "left")
        .select("doc_id", "digest", F.coalesce("license_ids", none).alias("license_ids"))
    )
