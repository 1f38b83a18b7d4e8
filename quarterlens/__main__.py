from quarterlens.cli import main

main()
