"""Model rollout from shadow mode through canary steps to production."""
