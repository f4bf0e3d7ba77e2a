"""Text search through the word index equals a look at every address."""

from adresreg.plans import addresses, lookups
from adresreg.plans.common import open_store
from tests.support import data_dir


def test_searches_find_every_address_with_all_words(spark):
    folder = data_dir("sf0.001")
    st = open_store(spark, folder, None, "search")
    listed = addresses.address_list(spark, folder, store=st).collect()
    words = {r.gid: {t.token for t in r.tokens or ()} for r in listed}
    common = max((w for ws in words.values() for w in ws if not w.isdigit()), key=lambda w: sum(w in ws for ws in words.values()))
    sample = listed[len(listed) // 2].label
    found = []
    for terms in ([common], [common.upper(), "1"], [sample], [sample, sample], ["1", "no such word"], [], ["..."]):
        rows = lookups.search_addresses(spark, folder, terms=terms, store=st)
        wanted = {w for t in terms for w in "".join(c if c.isalnum() else " " for c in t.lower()).split()}
        expected = {gid for gid, ws in words.items() if wanted and wanted <= ws}
        assert sorted(r.gid for r in rows.collect()) == sorted(expected)
        found.append(len(expected))
    assert found[0] > found[1] > 0 and found[2] == found[3] > 0
    assert len(st.versions("adres_words")) == 1  # later searches use the index that is there
    index = lookups.address_word_index(st).filter("token = '1'")
    assert "EqualTo(token,1)" in index._jdf.queryExecution().executedPlan().toString()
    addresses.address_list(spark, folder, "2020-01-01 00:00:00", store=st)
    lookups.search_addresses(spark, folder, store=st).collect()
    assert len(st.versions("adres_words")) == 2
