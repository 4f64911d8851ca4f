"""Domain plans: refine (bronze to silver), model (gold), insights and audits."""
