"""IRI expressions: external knowledge-base ids, base resolution, N-Triples terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicspark import config
from civicspark.functions.common import col_of
from civicspark.functions.text import strip_ws

_QID = r"^(?:wd:|[A-Za-z][A-Za-z0-9+.-]*:.*/)?(Q[0-9]+)$"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def _default(value):
    return F.lit(value).cast("string")


def wikidata_iri(c, default: str | None = None) -> Column:
    """'Q42', 'wd:Q42' or a URL ending in '/Q42' give the Wikidata entity IRI;
    anything else (including lower-case 'q42') gives the default."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(_QID),
                  F.concat(F.lit(config.WIKIDATA_ENTITY), F.regexp_extract(s, _QID, 1))
                  ).otherwise(_default(default))


def dbpedia_iri(c, default: str | None = None) -> Column:
    """A full http(s) IRI is kept; 'dbr:Name' or a bare name give the DBpedia
    resource IRI with spaces as '_'; empty or NULL gives the default."""
    s = strip_ws(col_of(c))
    name = F.regexp_replace(s, "^dbr:", "")
    return (F.when(s.startswith("http://") | s.startswith("https://"), s)
            .when(F.coalesce(name, F.lit("")) != "",
                  F.concat(F.lit(config.DBPEDIA_RESOURCE), F.replace(name, F.lit(" "), F.lit("_"))))
            .otherwise(_default(default)))


def base_with_separator(base: str) -> str:
    """The base followed by '/' unless it already ends with '/' or '#'."""
    return base if base.endswith(("/", "#")) else base + "/"


def resolve_iri(c, base: str = config.DEFAULT_BASE_IRI) -> Column:
    """Absolute IRIs (with a scheme) are kept; relative ones get the base."""
    v = col_of(c)
    return F.when(v.isNull(), F.lit(None).cast("string")) \
        .when(v.rlike(_SCHEME), v) \
        .otherwise(F.concat(F.lit(base_with_separator(base)), v))


def has_scheme(c) -> Column:
    return col_of(c).rlike(_SCHEME)


def nt_iri(c) -> Column:
    """An IRI as an N-Triples term, with characters that IRIs forbid
    percent-encoded as UTF-8 bytes."""
    encoded = col_of(c)
    for ch, code in ((" ", "%20"), ('"', "%22"), ("<", "%3C"), (">", "%3E"), ("{", "%7B"),
                     ("}", "%7D"), ("|", "%7C"), ("^", "%5E"), ("`", "%60"), ("\\", "%5C")):
        encoded = F.replace(encoded, F.lit(ch), F.lit(code))
    return F.concat(F.lit("<"), encoded, F.lit(">"))


def nt_literal(value, lang, datatype) -> Column:
    """A literal as an N-Triples term: escaped, with language or datatype."""
    v = col_of(value)
    escaped = F.replace(F.replace(F.replace(F.replace(
        v, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')),
        F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
    lang, datatype = col_of(lang), col_of(datatype)
    return (F.when(lang.isNotNull(), F.concat(quoted, F.lit("@"), lang))
            .when(datatype.isNotNull(), F.concat(quoted, F.lit("^^"), nt_iri(datatype)))
            .otherwise(quoted))
