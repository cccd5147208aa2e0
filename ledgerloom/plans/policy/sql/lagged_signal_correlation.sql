-- uses: lagged_signal_pairs as signal_pairs, signal_tests
SELECT * EXCLUDE (signal, horizon) FROM signal_tests
