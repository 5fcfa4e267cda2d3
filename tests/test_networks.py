"""Test loading network files that contain synthetic data quality issues."""

from scorepath.networks import queries
from scorepath.networks.files import load_network_files
from tests.support import assert_same_rows

FILES = {
    "social_nodes": 'id\na\n"b, jr"\nalone\n""\n',
    "social_edges": 'src,dst,relationship\na,"b, jr",\na,"b, jr",X\na,"b, jr",X\n"b, jr",a,\na,a,\na,who,\n,a,\n',
    "transport_nodes": "id,latitude,longitude,population\np,1.5,2,10\nq,,,5\nr,,,\n",
    "transport_edges": "src,dst,relationship,cost\nq,p,lane,3\np,q,lane,4\np,r,lane,0\nr,p,lane,\n",
}


def test_load_network_files_validates_rows_and_writes_queryable_graphs(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / f"{name}.csv").write_text(content)
    load_result = load_network_files(spark, str(tmp_path), f"{tmp_path}/graphs")

    rejected = [
        ("parallel", "a", None, None),
        ("parallel", "a", "X", None),
        ("parallel", "p", "lane", 4),
    ]
    rejected += [
        ("self_loop", "a", None, None),
        ("unknown_node", "a", None, None),
        *[("missing_id", *[None] * 3)] * 2,
    ]
    rejected += [("bad_cost", "p", "lane", 0), ("bad_cost", "r", "lane", None)]
    assert_same_rows(
        load_result.rejected.select("status", "src", "relationship", "cost"), rejected
    )
    assert_same_rows(
        load_result.outcomes().filter("status = 'isolated'").select("id"),
        [("alone",), ("r",)],
    )
    assert load_result.outcomes().count() == 18
    routes = queries.transport_shortest_paths(spark, f"{tmp_path}/graphs")
    assert_same_rows(routes, [("p", 0, None), ("q", 3, "p"), ("r", None, None)])
