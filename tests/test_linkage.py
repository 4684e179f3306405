"""Record linkage on made-up companies."""

from collections import defaultdict

from civicspark.operators.record_linkage import link_companies


def test_spellings_of_a_company_are_linked(spark):
    same = [
        [("A12345678", "Construcción Norte, S.L."), ("a-12345678", "CONSTRUCCION NORTE SL"), ("A12345687", "Cnstrucción Norte, S.L."),
         ("A13245678", "Construcción Norte S.L")],
        [("A12345768", "Limpiezas Sur")],  # a swapped id of the first, with another name
        [("B00000011", "Construcción Norte, S.L.")],  # the first one's name
        [("B00000012", "Xy"), ("B00000021", "X")],
        [(None, "Sin id"), ("", "SIN ID")], [(None, "Otra")], [("7", None), ("7", "")]]
    rows = [(i, *m) for i, group in enumerate(same) for m in group] * 2
    mentions = spark.createDataFrame(rows, "company int, id string, nombre string")
    groups = defaultdict(set)
    got = link_companies(mentions).collect()
    for r in got:
        groups[r.grupo].add(r.company)
    assert len(got) == len(rows) and sorted(groups.values(), key=min) == [{i} for i in range(len(same))]
    assert link_companies(mentions.limit(0)).count() == 0
