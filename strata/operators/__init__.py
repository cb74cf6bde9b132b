"""DataFrame -> DataFrame operators: cleaning, modelling, KPIs, audits."""
