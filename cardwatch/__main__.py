from cardwatch.cli import main

main()
