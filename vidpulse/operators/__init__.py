"""DataFrame -> DataFrame operators that the jobs in ``vidpulse.plans`` compose."""
