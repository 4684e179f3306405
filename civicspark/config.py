"""Vocabulary and defaults shared by the relational, graph and vector jobs.

Every constant here is a parameter default; callers can pass other values to
the jobs that use them.
"""

from __future__ import annotations

# Base namespace of the project's own resources, and its three sub-namespaces:
# entities (institutions, companies), data records, and the ontology.
NS = "https://www.mi-master.es/proyecto/"
UNI = NS + "entidad/"
DATA = NS + "datos/"
ONT = NS + "ontologia#"

# Standard vocabularies, as published.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
DCTERMS = "http://purl.org/dc/terms/"
DCAT = "http://www.w3.org/ns/dcat#"
SCHEMA = "https://schema.org/"
WIKIDATA_ENTITY = "http://www.wikidata.org/entity/"
DBPEDIA_RESOURCE = "http://dbpedia.org/resource/"

RDF_TYPE = RDF + "type"

# Institution code of the publishing institution (the owner of the data).
OWNER_CODE = "023"

# Default base for relative IRIs when the graph is exported or imported.
DEFAULT_BASE_IRI = "https://datos.example.org/"

# Default keyword list for the tender subject search.
TENDER_KEYWORDS = ("software", "informática", "informatica")

# Default pattern words for the graph tender description search.
GRAPH_TENDER_WORDS = ("software", "informática", "tecnología")

# Rows per block when dense ids are numbered; bounds the rows one task sorts.
ID_BLOCK_ROWS = 1 << 20

# Largest side, in rows, that a job broadcasts after counting it; bigger
# sides are joined by shuffle.
BROADCAST_MAX_ROWS = 1_000_000

# Default embedding dimension of the code-point encoder, and its name.
CODEPOINT_DIM = 128
CODEPOINT_ENCODER = "codepoint"
