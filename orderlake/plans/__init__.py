"""Jobs that build and maintain the lake: bronze, silver, gold, pipeline orchestration, export and inspection."""
