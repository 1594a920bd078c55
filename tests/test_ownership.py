"""Groups of companies, against a union of links one by one."""

import random

from pyspark.sql import functions as F

from corpreg.plans.ownership import end_owners, grouped_companies, ownership_links


def grouped(spark, links):
    rows = grouped_companies(spark.createDataFrame(links, "owned string, owner string")).collect()
    assert len({r.cnpj_basico for r in rows}) == len(rows)
    return {r.cnpj_basico: (r.group_id, r.n_companies) for r in rows}


def united(links):
    groups = {end: {end} for link in links for end in link}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for end in groups[b]:
                groups[end] = groups[a]
    return {end: (min(group), len(group)) for end, group in groups.items()}


def test_chains_stars_circles_and_loners(spark):
    names = [f"{i:08}" for i in range(400)]
    random.Random(3).shuffle(names)
    chain = list(zip(names[:100], names[1:100]))
    star = [(names[100], name) for name in names[101:200]]
    circle = list(zip(names[200:220], names[201:220] + names[200:201]))
    links = chain + star + circle + circle + [(names[300], names[300]), (names[301], names[302])]
    assert grouped(spark, links) == united(links)
    assert grouped(spark, []) == {}


def test_random_links(spark):
    draw = random.Random(4)
    links = [(f"{draw.randrange(300):08}", f"{draw.randrange(300):08}") for _ in range(150)]
    assert grouped(spark, links) == united(links)


def test_only_full_company_ids_make_links(spark):
    rows = [("00000001", "1", "00000002000195"), ("00000001", "1", "00000002000195"),
            ("00000003", "2", "00000002000195"), ("00000004", "1", "***123456**"),
            ("00000005", "1", "00000002000195\n"), ("00000006", "1", None),
            (None, "1", "00000002000195"), ("00000007", "1", "0000000200019")]
    socios = spark.createDataFrame(rows, "cnpj_basico string, identificador_de_socio string, "
                                         "cnpj_ou_cpf_do_socio string")
    assert [tuple(r) for r in ownership_links(socios).collect()] == [("00000001", "00000002")]


def test_end_owners_over_chains_and_circles(spark):
    def owned_by(root):
        return ("1", f"company {root}", f"{root:08}000100")

    # Made-up partners: 1 is owned by 2, 2 by 3 and a person, 3 by 1 and a person; 4 owns itself
    # only; 5 belongs to a company without partners, twice, and to 2.
    ann, bob, far = ("2", "ANN", None), ("2", "BOB", "***1**"), owned_by(99)
    rows = [(1, *owned_by(2)), (2, *owned_by(3)), (2, *ann), (3, *owned_by(1)), (3, *bob),
            (4, *owned_by(4)), (5, *far), (5, *far), (5, *owned_by(2)), (5, *ann)]
    socios = spark.createDataFrame(
        [(f"{root:08}", *owner) for root, *owner in rows],
        "cnpj_basico string, identificador_de_socio string, nome_do_socio string, "
        "cnpj_ou_cpf_do_socio string")
    found = end_owners(socios).collect()
    assert sorted((int(r[0]), r[2], r[4]) for r in found) == [
        (1, "ANN", 1), (1, "BOB", 2), (2, "ANN", 0), (2, "BOB", 1), (3, "ANN", 2), (3, "BOB", 0),
        (5, "ANN", 0), (5, "BOB", 2), (5, "company 99", 0)]


def test_people_are_spread_over_tasks(spark):
    rows = [(f"{i % 50:08}", "2", f"MADE-UP PERSON {i}", "***000000**") for i in range(2_000)]
    socios = spark.createDataFrame(rows, "cnpj_basico string, identificador_de_socio string, "
                                         "nome_do_socio string, cnpj_ou_cpf_do_socio string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = end_owners(socios)
        files = found.groupBy(F.input_file_name()).count().collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sum(f["count"] for f in files) == 2_000 and max(f["count"] for f in files) < 1_000
