"""DataFrame-to-DataFrame operators on bars, refined rows and notifications."""
