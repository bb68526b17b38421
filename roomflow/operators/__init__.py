"""DataFrame-to-DataFrame operators: typing, windows, totals, audience, feeds, codecs."""
