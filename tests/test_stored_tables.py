"""Tables that many model fits read are stored first, so that each fit plans and reads only a file."""

from __future__ import annotations

from mailsift.plans import modelling


def test_feature_matrix_is_stored_before_the_fits(spark, small_messages, monkeypatch):
    monkeypatch.setattr(modelling, "messages", lambda *_: small_messages)
    monkeypatch.setattr(modelling, "pit_feature_matrix", lambda m: m.select("email_id", "label"))
    data, train, test = modelling._matrix_split(spark, "")
    assert data.inputFiles() and all("feature-matrix" in f for f in data.inputFiles())
    assert (train.count(), test.count()) == (8, 2)
