-- uses: signal_tests
SELECT * FROM signal_tests WHERE n >= 5
