"""Model features exposed as tables for inspection."""
