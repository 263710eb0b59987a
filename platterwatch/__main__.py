from platterwatch.cli import main

main()
