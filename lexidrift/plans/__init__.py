"""The wired pipeline (:class:`~lexidrift.plans.corpus.Corpus`) and one job per report."""
