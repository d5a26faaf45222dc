"""Models trained on the sales fact table. Predictive models train on data before a cutoff and are evaluated after it."""
