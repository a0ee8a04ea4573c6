"""Loading a folder of dump files."""

from loomkg.sources.ntriples import folder_triples


def test_blank_nodes_belong_to_their_file(spark, tmp_path):
    folder = tmp_path / "dump_SUCCESS" / "old"
    folder.mkdir(parents=True)
    text = '<a> <p> <b> .\n_:x <p> "1" .\nbroken\n'
    (folder / "one+1.nt").write_text(text + "<a> <p> <b> .\n")
    (folder.parent / "two.nt").write_text(text)
    for marker in ("two.nt.crc", "_SUCCESS"):
        (folder.parent / marker).write_text("<no> <p> <b> .\n")
    triples, invalid = folder_triples(spark, str(folder.parent))
    assert {tuple(r) for r in triples.collect()} == {
        ("<a>", "<p>", "<b>", None, 3), ("_:x", "<p>", '"1"', "old/one+1.nt", 1), ("_:x", "<p>", '"1"', "two.nt", 1)
    }
    assert sorted(tuple(r) for r in invalid.collect()) == [("old/one+1.nt", "broken"), ("two.nt", "broken")]
