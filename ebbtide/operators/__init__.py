"""Analyses of symbols, portfolios, trading decisions, fills and account performance."""
